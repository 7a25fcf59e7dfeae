"""Merge independent, multi-step row-wise computations into shared projections."""

from itertools import zip_longest

from pyspark.sql import Column, DataFrame

# The ordered projection steps of one computation. Each step may reference columns from earlier steps.
Steps = list[dict[str, Column]]


def with_steps(df: DataFrame, *computations: Steps) -> DataFrame:
    """Add the columns of independent computations, then drop their temporary columns (prefixed with `_`).

    Steps at the same index are merged into one projection. Spark excludes projections containing a lambda from
    whole-stage code generation, so each projection eliminated saves a full copy of every row.
    """
    temp_columns = []
    for steps in zip_longest(*computations, fillvalue={}):
        columns = {name: column for step in steps for name, column in step.items()}
        temp_columns += [name for name in columns if name.startswith("_")]
        df = df.withColumns(columns)
    return df.drop(*temp_columns) if temp_columns else df
