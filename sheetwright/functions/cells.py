"""Uniform access to column values, whether they are mixed-type worksheet cells or a native Spark type."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    StringType,
    StructType,
    TimeType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from sheetwright.functions.dates import (
    millisecond_text,
    parsed_date_text,
    timestamp_text,
)
from sheetwright.functions.fragments import SqlExpr, case_when, identifier, string
from sheetwright.functions.numbers import decimal_text, double_text, integer_text
from sheetwright.functions.text import WHITESPACE_PATTERN, is_white, trim
from sheetwright.functions.tsql import (
    datetime_literal,
    unescaped_string_literal,
    string_literal,
)
from sheetwright.schema import CELL_SCHEMA

CellAccessor = Callable[["Cell"], SqlExpr]

_Renderer = Callable[[SqlExpr], SqlExpr]
_NULL_STRING: SqlExpr = "CAST(NULL AS STRING)"

# Fast path: most text needs no trimming, quote escaping or date parsing, and one regex check is cheaper than all three.
_PLAIN_TEXT_PATTERN = string(rf"\A\w[^'/-]*+(?<!{WHITESPACE_PATTERN})\z")


class ColumnError(ValueError):
    """Raised when a required column is missing, ambiguous or of a type that has no SQL literal."""


@dataclass(frozen=True)
class Cell:
    """SQL expressions for the text, number, timestamp and boolean parts of ``value``; None for types it cannot hold.

    A value is *missing* if it is null, unset or NaN, and *blank* if it is missing or only whitespace. The methods
    are *accessors* that can be applied to columns with ``cell_column`` or ``map_cells``.
    """

    value: SqlExpr
    text: SqlExpr | None = None
    number: SqlExpr | None = None
    timestamp: SqlExpr | None = None
    boolean: SqlExpr | None = None
    number_text: _Renderer = double_text

    @classmethod
    def of(cls, df: DataFrame, name: str, value: SqlExpr | None = None) -> "Cell":
        """Create a cell for the column ``name`` (case-sensitive), or for a ``value`` expression of the same type."""
        if name not in df.columns:
            raise ColumnError(f"Missing column: {name}")
        value = value or identifier(name)
        data_type = df.schema[name].dataType
        match data_type:
            case StructType() if data_type.simpleString() == CELL_SCHEMA.simpleString():
                return cls(
                    value, f"{value}.s", f"{value}.n", f"{value}.ts", f"{value}.b"
                )
            case StringType() | CharType() | VarcharType():
                return cls(value, text=value)
            case NullType() | TimeType():
                return cls(value, text=f"string({value})")
            case DoubleType():
                return cls(value, number=value)
            case FloatType():
                return cls(
                    value,
                    number=f"if({value} = rint({value}), double({value}), double(string({value})))",
                )
            case IntegralType():
                return cls(value, number=value, number_text=integer_text)
            case DecimalType():
                return cls(value, number=value, number_text=decimal_text)
            case TimestampNTZType() | TimestampType() | DateType():
                return cls(value, timestamp=f"CAST({value} AS TIMESTAMP_NTZ)")
            case BooleanType():
                return cls(value, boolean=value)
        raise ColumnError(
            f"Column {name} is of type {data_type.simpleString()}, which has no SQL literal"
        )

    @property
    def is_mixed(self) -> bool:
        return self.text is not None and self.number is not None

    def is_missing(self) -> SqlExpr:
        return self._by_kind(
            text="false",
            number="false",
            timestamp="false",
            boolean="false",
            missing="true",
        )

    def is_blank(self) -> SqlExpr:
        return self._by_kind(
            text=is_white,
            number="false",
            timestamp="false",
            boolean="false",
            missing="true",
        )

    def unless_blank(self, na_tokens: Collection[str] = ()) -> SqlExpr:
        """Return the value in its original type, or null if it is blank or is text listed in ``na_tokens``."""
        is_na_token = (
            f"{self.text} IN ({', '.join(map(string, na_tokens))})"
            if na_tokens and self.text
            else "false"
        )
        return f"if({self.is_blank()} OR {is_na_token}, NULL, {self.value})"

    def parts(self) -> list[SqlExpr]:
        """Return the value's typed parts, with NaN as null. Two values are equal if and only if all parts match."""
        number = self.number and f"if(isnan({self.number}), NULL, {self.number})"
        return [
            part for part in (self.text, number, self.timestamp, self.boolean) if part
        ]

    def kind(self) -> SqlExpr:
        """Classify as missing, blank_text, date_text, text, whole_number, other_number, timestamp or boolean."""

        def classify_text(s: SqlExpr) -> SqlExpr:
            is_date = f"{parsed_date_text(s)} IS NOT NULL"
            return case_when(
                [(is_white(s), "'blank_text'"), (is_date, "'date_text'")],
                otherwise="'text'",
            )

        return self._by_kind(
            text=classify_text,
            number=lambda n: f"if({n} % 1 = 0, 'whole_number', 'other_number')",
            timestamp="'timestamp'",
            boolean="'boolean'",
            missing="'missing'",
        )

    def clean_text(self) -> SqlExpr:
        """Return normalized text: trimmed, with dates in a canonical format and blanks as the empty string."""
        return self._by_kind(
            text=lambda s: f"if({s} RLIKE {_PLAIN_TEXT_PATTERN}, {s}, coalesce({parsed_date_text(s)}, {trim(s)}))",
            missing="''",
        )

    def trimmed_text(self) -> SqlExpr:
        """Return the value as trimmed text without parsing dates, or null if it is blank."""
        return self._by_kind(text=lambda s: f"if({is_white(s)}, NULL, {trim(s)})")

    def raw_text(self) -> SqlExpr:
        """Return the value as text, exactly as entered, or null if it is missing."""
        return self._by_kind(text=lambda s: s)

    def stored_text(self) -> SqlExpr:
        """Return the text used to compare stored rules: unmodified, or the empty string if the value is missing."""
        return self._by_kind(text=lambda s: s, missing="''")

    def date_text(self) -> SqlExpr:
        """Return ``YYYY-MM-DD HH:MM:SS`` for a timestamp or text in a supported date format, otherwise null."""
        return self._by_kind(
            text=parsed_date_text, number=_NULL_STRING, boolean=_NULL_STRING
        )

    def literal(self, blank_as_null: bool = False, read_dates: bool = True) -> SqlExpr:
        """Render the value as a T-SQL literal based on its type. Never returns null.

        Blanks render as ``N''``, or ``NULL`` if ``blank_as_null`` is set. If ``read_dates`` is false, text is not
        parsed as a date.
        """
        blank_literal = string("NULL" if blank_as_null else "N''")

        def render_text(s: SqlExpr) -> SqlExpr:
            literal = string_literal(trim(s))
            if read_dates:
                literal = (
                    f"coalesce({datetime_literal(parsed_date_text(s))}, {literal})"
                )
            return case_when(
                [
                    (f"{s} RLIKE {_PLAIN_TEXT_PATTERN}", unescaped_string_literal(s)),
                    (is_white(s), blank_literal),
                ],
                otherwise=literal,
            )

        return self._literal_by_kind(render_text, timestamp_text, blank_literal)

    def text_literal(self) -> SqlExpr:
        """Render the trimmed text as an ``N'...'`` literal, even if it is a date. Never returns null."""
        return string_literal(self._by_kind(text=trim, missing="''"))

    def exact_literal(self) -> SqlExpr:
        """Render a T-SQL literal that round-trips the value: text unmodified, milliseconds kept, ``NULL`` if missing."""
        return self._literal_by_kind(string_literal, millisecond_text, string("NULL"))

    def _literal_by_kind(
        self, render_text: _Renderer, format_timestamp: _Renderer, missing: SqlExpr
    ) -> SqlExpr:
        return self._by_kind(
            text=render_text,
            number=lambda n: unescaped_string_literal(self.number_text(n)),
            timestamp=lambda ts: datetime_literal(format_timestamp(ts)),
            boolean=lambda b: unescaped_string_literal(_format_boolean(b)),
            missing=missing,
        )

    def _by_kind(
        self, missing: SqlExpr = _NULL_STRING, **handlers: _Renderer | SqlExpr
    ) -> SqlExpr:
        """Build a CASE expression that dispatches on the value's type. Types with no handler return their clean text."""
        handlers = {
            "number": self.number_text,
            "timestamp": timestamp_text,
            "boolean": _format_boolean,
            **handlers,
        }
        values = {
            "text": self.text,
            "number": self.number,
            "timestamp": self.timestamp,
            "boolean": self.boolean,
        }
        branches = []
        for kind, value in values.items():
            if value is not None:
                is_set = f"{value} IS NOT NULL" + (
                    f" AND NOT isnan({value})" if kind == "number" else ""
                )
                branches.append(
                    (
                        is_set,
                        (
                            handlers[kind](value)
                            if callable(handlers[kind])
                            else handlers[kind]
                        ),
                    )
                )
        return case_when(branches, missing)


def cell_column(df: DataFrame, name: str, accessor: CellAccessor) -> Column:
    """Apply an accessor, such as ``Cell.clean_text``, to a single column."""
    return F.expr(accessor(Cell.of(df, name)))


def cell_array(df: DataFrame, names: Sequence[str], accessor: CellAccessor) -> Column:
    """Apply an accessor to several columns of the same type and return the results as an array.

    The expression appears once in the query plan rather than once per column. Ten copies generate a method too large
    for the JVM to compile, and take longer to optimize than a small table takes to render.
    """
    element = Cell.of(df, names[0], "cell")
    return F.expr(
        f"transform(array({', '.join(map(identifier, names))}), cell -> {accessor(element)})"
    )


def map_cells(
    df: DataFrame, columns: Iterable[str], accessor: CellAccessor
) -> DataFrame:
    """Replace each of the given columns with the result of applying the accessor to it."""
    cells = {name: Cell.of(df, name) for name in columns}
    mixed_cols = [name for name, cell in cells.items() if cell.is_mixed]
    exprs = {
        name: f"_views[{mixed_cols.index(name)}]" if cell.is_mixed else accessor(cell)
        for name, cell in cells.items()
    }
    with_array_df = (
        df.withColumn("_views", cell_array(df, mixed_cols, accessor))
        if mixed_cols
        else df
    )
    aliased_exprs = {
        name: f"{expr} AS {identifier(name)}" for name, expr in exprs.items()
    }
    return with_array_df.selectExpr(
        *(aliased_exprs.get(name, identifier(name)) for name in df.columns)
    )


def _format_boolean(boolean: SqlExpr) -> SqlExpr:
    return f"if({boolean}, 'True', 'False')"
