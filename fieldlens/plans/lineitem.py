"""Order line profile: how each line measure tracks the return flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlens.operators.indexing import index_labels
from fieldlens.operators.profile import profile
from fieldlens.plans.weather import read_table

LINE_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def flagship_lineitem_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of four line measures against the indexed return flag."""
    lines = read_table(spark, tables_dir, "lineitem").select(*LINE_MEASURES, "l_returnflag")
    indexed = index_labels(lines, ["l_returnflag"], output_columns=["return_flag_index"])
    return profile(indexed, LINE_MEASURES, "return_flag_index", exact=True)
