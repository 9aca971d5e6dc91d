"""Number formatting: exact digits for whole numbers, otherwise the shortest decimal that round-trips."""

from sheetwright.functions.fragments import SqlExpr, case_when

_LIMB_DIGITS = 18
_LIMB_BASE = 10**_LIMB_DIGITS
_MAX_DOUBLE_LIMBS = 18


def double_text(x: SqlExpr) -> SqlExpr:
    """Format a non-NaN double: ``850132.0`` as ``850132``, ``8501.32`` unchanged, and ``0.00002`` as ``2e-05``."""
    return case_when(
        [
            (f"abs({x}) < {2**63}D AND {x} = rint({x})", f"string(bigint({x}))"),
            (f"abs({x}) >= 1e-3 AND abs({x}) < 1e7", f"string({x})"),
            (f"abs({x}) = double('Infinity')", _with_sign(x, "'inf'")),
            (f"abs({x}) >= {2**63}D", _with_sign(x, _format_exact_digits(f"abs({x})"))),
            (
                f"abs({x}) < 1e-4",
                _with_sign(x, _format_shortest_scientific(f"abs({x})")),
            ),
        ],
        otherwise=f"trim(TRAILING '0' FROM string(CAST({x} AS DECIMAL(38, 21))))",
    )


def integer_text(x: SqlExpr) -> SqlExpr:
    return f"string({x})"


def decimal_text(x: SqlExpr) -> SqlExpr:
    """Format a decimal at full precision, without trailing fractional zeros."""
    return f"format_number({x}, '0.{'#' * 38}')"


def _with_sign(x: SqlExpr, magnitude: SqlExpr) -> SqlExpr:
    return f"concat(if({x} < 0, '-', ''), {magnitude})"


def _format_shortest_scientific(x: SqlExpr) -> SqlExpr:
    """Return the shortest scientific notation that round-trips.

    Each precision is tried in turn because the JVM's default formatting is not always the shortest. A power of two
    is closer to the double below it than to the one above, so its 16-digit form may round-trip only when rounded up.
    That candidate is tried before the 17-digit form.
    """
    candidates = f"transform(sequence(0, 16), digits -> format_string(concat('%.', digits, 'e'), {x}))"
    sixteen_digits = f"format_string('%.15e', {x})"
    rounded_up = f"concat(CAST(left({sixteen_digits}, 17) AS DECIMAL(16, 15)) + 1e-15BD, substr({sixteen_digits}, 18))"
    return f"filter(array_insert({candidates}, 17, {rounded_up}), candidate -> double(candidate) = {x})[0]"


def _format_exact_digits(x: SqlExpr) -> SqlExpr:
    """Return all digits of a positive double beyond the BIGINT range, where casts keep only the first 17.

    The value is halved until it fits in a BIGINT, then doubled back using multi-precision arithmetic on decimal
    limbs. A doubled limb is even, so adding the carry from its neighbour cannot overflow again.
    """
    shift = f"(int(log2({x})) - 60)"
    mantissa = f"bigint({x} / pow(2, {shift}))"
    zeros = f"array_repeat(0L, {_MAX_DOUBLE_LIMBS - 2})"
    limbs = f"concat({zeros}, array({mantissa} div {_LIMB_BASE}, {mantissa} % {_LIMB_BASE}))"
    doubled = f"transform(limbs, (limb, i) -> limb * 2 % {_LIMB_BASE} + coalesce(get(limbs, i + 1), 0L) * 2 div {_LIMB_BASE})"
    result_limbs = (
        f"aggregate(sequence(1, {shift}), {limbs}, (limbs, step) -> {doubled})"
    )
    return f"trim(LEADING '0' FROM array_join(transform({result_limbs}, limb -> lpad(limb, {_LIMB_DIGITS}, '0')), ''))"
