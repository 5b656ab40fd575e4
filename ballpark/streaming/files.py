"""Streams of text files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballpark.schemas import TEXT_COLUMN

TEXT_SCHEMA = f"{TEXT_COLUMN} string"
#: Files older than the newest one seen by more than this are skipped; a hundred years skips none.
MAX_FILE_AGE = "36500d"


def read_text_stream(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """Lines of the text files arriving under ``input_dir``, oldest file first.

    Files in nested folders are read too; ``max_files_per_trigger`` bounds how
    many new files one batch takes. Late files are read however old they are; the
    price is that the stream remembers the name of every file it has read. Give a
    shorter ``max_file_age`` only where older files never arrive.
    """
    reader = spark.readStream.schema(TEXT_SCHEMA).option("recursiveFileLookup", "true")
    reader = reader.option("maxFileAge", max_file_age)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(input_dir)


def apply_trigger(writer, available_now: bool, processing_time: str | None):
    """Run once over what is there (``available_now``), every ``processing_time``, or as fast as data comes."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time is not None:
        return writer.trigger(processingTime=processing_time)
    return writer
