"""Pick rows of stored files by their places, so that wide rows stay where they are.

A row's place is its file and its number in that file. To find rows, a query shuffles the
few columns it compares and their places; the whole rows are then read again and those
at the places found are kept, without shuffling any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.ids import shared_dir
from martloom.operators.lookups import sent_if_few

PLACE = ("_file", "_row")
#: Places are sent to every task as words, each for 64 neighbouring rows, if there are at most so many words.
MOST_WORDS = 5_000_000


def with_places(stored: DataFrame) -> DataFrame:
    """stored, a table as read from its files, with each row's place in the columns PLACE."""
    return stored.select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def rows_at(stored: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of stored, a table as read from its files, whose places are among places."""
    shared_dir(stored.sparkSession)
    word, bit = F.shiftright("_row", 6).alias("_word"), F.col("_row").bitwiseAND(63).cast("int").alias("_bit")
    one = F.expr("shiftleft(1L, _bit)")
    words = places.select("_file", word, bit).groupBy("_file", "_word").agg(F.bit_or(one).alias("_bits")).checkpoint(eager=True)
    found = with_places(stored).select(*stored.columns, "_file", word, bit).join(sent_if_few(words, MOST_WORDS), ["_file", "_word"])
    return found.where(F.getbit("_bits", F.col("_bit")) == 1).select(*stored.columns)
