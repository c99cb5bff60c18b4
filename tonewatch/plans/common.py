"""Helper functions shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.models.wordlists import GazetteerRecogniser, LexiconClassifier
from tonewatch.operators.enrich import Enricher
from tonewatch.sources.scratch import new_scratch_folder
from tonewatch.sources.store import Table
from tonewatch.sources.tables import Tables
from tonewatch.sources.topics import FolderBroker
from tonewatch.streaming.run import Run


def read_stored_posts(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return Tables(spark, data_dir).read("post_archive", spread)


def read_stored_messages(
    spark: SparkSession, data_dir: str, *table_names: str
) -> DataFrame:
    """Read the given message tables, repartitioned for parallel decoding."""
    return Tables(spark, data_dir).messages(table_names, spread=True)


def read_message_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a message table as a stream, repartitioned for parallel decoding."""
    return Tables(spark, data_dir).stream(table_name, spread=True)


def word_list_classifier(tables: Tables) -> LexiconClassifier:
    return LexiconClassifier(tables.read("sentiment_lexicon"))


def word_list_recogniser(tables: Tables) -> GazetteerRecogniser:
    return GazetteerRecogniser(tables.read("entity_gazetteer"))


def word_list_enricher(tables: Tables) -> Enricher:
    return Enricher(word_list_classifier(tables), word_list_recogniser(tables))


def create_scratch_table(spark: SparkSession, purpose: str) -> Table:
    return Table(new_scratch_folder(spark, purpose))


def create_scratch_broker(spark: SparkSession) -> FolderBroker:
    return FolderBroker(new_scratch_folder(spark, "topics"))


def create_scratch_run(spark: SparkSession) -> Run:
    """Create a run with a new checkpoint that stops after processing all available input."""
    return Run(new_scratch_folder(spark, "checkpoint"), drain=True)
