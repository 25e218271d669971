"""Test helpers for comparing results, overriding settings and injecting failures."""

from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from tastemill import settings
from tastemill.operators.frames import create_local_dataframe
from tastemill.sources import files

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.MAX_BROADCAST_VALUES.name: 0,
    settings.SEARCH_BLOCK_ROWS.name: 25,
    settings.CO_LIKE_TILE_ITEMS.name: 16,
    settings.HOT_KEY_ROWS.name: 30,
}


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_before(version_file):
    """Inject and expect a crash just before committing a table version whose path contains ``version_file``."""
    original_create_text = files.create_text

    def create_or_crash(spark, path, text):
        if version_file in path:
            raise SimulatedCrash("simulated crash")
        original_create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(files, "create_text", create_or_crash)
        yield


def make_df(spark, schema, rows):
    columns = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as a sorted list of tuples, with nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def vectors(factors_df, key_col):
    """Collect a factor DataFrame into a dict mapping each key to its feature array."""
    return {
        row[key_col]: np.array(row["features"])
        for row in factors_df.select(key_col, "features").collect()
    }


def vectors_from_elements(elements: pd.DataFrame, key_col):
    sorted_elements = elements.sort_values("factor_index")
    return {
        key: group["factor_value"].to_numpy()
        for key, group in sorted_elements.groupby(key_col)
    }


def assert_same_vectors(actual, expected, tolerance=1e-9):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected],
        list(expected.values()),
        rtol=0,
        atol=tolerance,
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that columns, types and rows match, ignoring row order and comparing floats to within 1e-9."""
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=0, atol=1e-9, err_msg=field.name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), field.name


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Capture the physical plan of every Parquet write inside the block, including intermediate tables."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield plans
