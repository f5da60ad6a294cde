"""Features extracted from a movie's title and genre list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.defaults import LAST_CLASSIC_YEAR, MAX_GENRES

# A release year is four ASCII digits in parentheses; genres are pipe-delimited.
YEAR_IN_TITLE = r"\(([0-9]{4})\)"
GENRE_SEPARATOR = r"\|"


def release_year(title: Column) -> Column:
    """Extract the first parenthesized year anywhere in the title, or null if there is none."""
    return F.regexp_extract(title, YEAR_IN_TITLE, 1).try_cast("int")


def is_classic(year: Column, last_classic_year: int = LAST_CLASSIC_YEAR) -> Column:
    """Return 1 if ``year <= last_classic_year``, 0 if it is later, and null if it is null."""
    return (year <= last_classic_year).cast("int")


def split_genres(genres: Column) -> Column:
    """Split a genre string into an array without trimming. Keeps empty and duplicate entries."""
    return F.split(genres, GENRE_SEPARATOR)


def genre_list(genres: Column, max_genres: int = MAX_GENRES) -> Column:
    """Return a movie's first ``max_genres`` genres, which are used by analyses and models."""
    return F.slice(split_genres(genres), 1, max_genres)
