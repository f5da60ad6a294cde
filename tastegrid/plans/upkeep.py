"""Incrementally update the stored catalogue and the saved additive model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.models.additive import AdditiveModel
from tastegrid.operators.catalogue import upsert_catalogue
from tastegrid.operators.events import (
    ArrivalBatch,
    split_arrival_batches,
    deduplicate_events,
    valid_events,
)
from tastegrid.operators.summaries import merge_totals, rating_totals
from tastegrid.sources import text_files
from tastegrid.sources.dataset import RATING_COLUMNS
from tastegrid.sources.folders import Folder
from tastegrid.sources.outputs import (
    VersionedOutput,
    Version,
    fingerprint,
    table_digest,
)
from tastegrid.sources.scratch import materialize, scratch_scope

INITIAL_FIT_LABEL = "history"


def merge_catalogue(movies: DataFrame, movie_lines: DataFrame, output: str) -> Folder:
    """Parse raw movie lines and upsert them into the stored ``catalogue`` without deleting rows.

    The first run merges into ``movies``; later runs merge into the latest published catalogue.
    """
    target = VersionedOutput(movies.sparkSession, output)
    existing = target.read("catalogue") if target.versions else movies
    parsed = text_files.parse_movie_lines(movie_lines)
    with target.publish() as folder:
        folder.write_all(
            catalogue=upsert_catalogue(existing, text_files.latest_movies(parsed)),
            quarantine=text_files.bad_movie_lines(parsed),
        )
    return folder


def refresh_effects(history: DataFrame, events: DataFrame, output: str) -> Folder:
    """Fit movie and user effects on the history, then publish an update per monthly event batch.

    Batches that were already applied are skipped. If a batch has new events, its previous rows are
    replaced to avoid double counting. A change to the history triggers a full refit.
    The latest ``model`` is equivalent to one fitted from scratch.
    """
    target = VersionedOutput(history.sparkSession, output)
    label = f"{INITIAL_FIT_LABEL}.{fingerprint(table_digest(history.select(*RATING_COLUMNS)))}"
    if not target.versions or _versions_since_full_fit(target)[0].label != label:
        with target.publish(label) as folder:
            AdditiveModel.fit(history, save_to=folder / "model")
    model = AdditiveModel.load(target.latest() / "model")
    with scratch_scope():
        for batch in split_arrival_batches(materialize(deduplicate_events(events))):
            applied = _applied_months(target)
            if (
                batch.period not in applied
                or applied[batch.period].label != batch.label
            ):
                model = _apply_month(model, history, batch, target)
    return target.latest()


def _versions_since_full_fit(target: VersionedOutput) -> list[Version]:
    """Return the version of the latest full fit and all later versions."""
    fit_indices = [
        i
        for i, v in enumerate(target.versions)
        if v.label.startswith(INITIAL_FIT_LABEL)
    ]
    return target.versions[max(fit_indices, default=0) :]


def _applied_months(target: VersionedOutput) -> dict[str, Version]:
    """Map each month applied since the last full fit to the latest version that applied it."""
    return {
        ArrivalBatch.period_of(version.label): version
        for version in _versions_since_full_fit(target)[1:]
    }


def _apply_month(
    model: AdditiveModel,
    history: DataFrame,
    batch: ArrivalBatch,
    target: VersionedOutput,
) -> AdditiveModel:
    """Apply a monthly batch and publish the updated model.

    Movie totals are updated incrementally. User effects need one full scan because every movie
    effect changes.
    """
    applied = _applied_months(target)
    previous_version = applied.pop(batch.period, None)
    with target.publish(batch.label) as folder:
        new_rows = folder.write("ratings", valid_events(batch.events).drop("event_id"))
        totals = [
            rating_totals(new_rows, "item_id"),
            model.items.withColumnRenamed("n_item", "n"),
        ]
        if previous_version:
            previous_totals = rating_totals(
                previous_version.folder.read("ratings"), "item_id"
            )
            totals.append(
                previous_totals.withColumns({c: -F.col(c) for c in ("n", "rating_sum")})
            )
        all_ratings = history.select(*RATING_COLUMNS).union(new_rows)
        if applied:
            all_ratings = all_ratings.union(
                target.read_appended("ratings", list(applied.values()))
            )
        return AdditiveModel.fit(
            all_ratings,
            lambda_item=model.lambda_item,
            lambda_user=model.lambda_user,
            item_totals=merge_totals(*totals, key="item_id").filter(F.col("n") > 0),
            save_to=folder / "model",
        )
