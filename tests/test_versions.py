"""Refreshes that readers never see half done, and a rollup kept current from new lines alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder, rows_of
from tillroll.operators.sales import sales_rollup
from tillroll.plans.loading import ResumableLoad
from tillroll.plans.tables import full_refresh
from tillroll.plans.workspace import new_database, new_folder
from tillroll.schemas import POS_LINES_SCHEMA

FOLDER = data_folder("sf0.001")


def _failing(df):
    return df.withColumn("a", F.raise_error(F.lit("made to fail")).cast("long"))


def test_a_failed_refresh_leaves_the_old_rows(spark):
    table = f"{new_database(spark, 'safe')}.t"
    full_refresh(spark.range(5).select(F.col("id").alias("a")), table)
    with pytest.raises(Exception, match="made to fail"):
        full_refresh(_failing(spark.table(table)), table)
    assert spark.table(table).count() == 5
    full_refresh(spark.table(table).where("a > 2"), table)   # may read the table it replaces
    assert rows_of(spark.table(table)) == [(3,), (4,)]


def _line(**values):
    return tuple(values.get(f.name) for f in POS_LINES_SCHEMA)
