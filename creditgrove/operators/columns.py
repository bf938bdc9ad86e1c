"""Helpers for selecting, validating and reshaping columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from creditgrove.functions.numbers import double_sql


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "the input"
) -> None:
    """Raise a ``ValueError`` listing all missing columns if ``df`` lacks any of ``names``."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in names if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(f"{description} lacks the columns {', '.join(missing_cols)}")


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    return df.drop(*names)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def fill_numeric(
    df: DataFrame, value: float = 0, names: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN in numeric columns with a constant. String columns are unchanged."""
    return df.na.fill(value, names)


def nan_as_null(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in the named columns (default: all columns)."""
    float_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("float", "double") and (names is None or name in names)
    ]
    return df.withColumns(
        {name: F.expr(f"IF(isnan(`{name}`), NULL, `{name}`)") for name in float_cols}
    )


def flatten(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return df.select(
        *(f"`{column}`.*" if column == name else f"`{column}`" for column in df.columns)
    )


def block_filter_pushdown(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from recomputing the named columns. Rows and columns are unchanged.

    The optimiser pushes a filter below a projection by inlining the projected expression at every reference in the
    predicate. It cannot do so for a generator's output, so the columns are passed through a generator.
    """
    other_cols = _quote_names(name for name in df.columns if name not in names)
    barrier_df = df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(_quote_names(names))})))"
    )
    return barrier_df.selectExpr(*_quote_names(df.columns))


def with_parameters(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Add constant double columns without inlining their values in the generated code.

    Literals are compiled into the code, so changing one in a loop forces recompilation and JIT warm-up on every
    iteration. Generator output is treated as data, so all iterations reuse the code the JVM has already optimised.
    """
    fields = ", ".join(
        f"{double_sql(value)} AS `{name}`" for name, value in values.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def column_name_at(names: Sequence[str], index_col: str = "slot") -> Column:
    """Look up ``column_name`` by its index in ``names``. Integer keys are cheaper, so do this at the end of a plan."""
    return F.get(F.lit(list(names)), index_col).alias("column_name")


def unpivot_structs(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot all non-ID columns, which must share a struct type, into rows of ``column_name`` and struct fields."""
    return flatten(df.unpivot(list(id_cols), None, "column_name", "value"), "value")


def preview(
    df: DataFrame, num_rows: int = 20, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows, arbitrary unless ``order_by`` is set. Each task emits at most that many."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def _quote_names(names: Iterable[str]) -> list[str]:
    return [f"`{name}`" for name in names]
