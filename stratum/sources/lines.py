"""Parsers for raw text lines: measurements and key,value records.

Each parser reads a DataFrame with a string column of lines (from a table of
delivered lines, or from ``spark.read.text``). A line is cut once into
whitespace tokens (or tab fields) and only the short pieces are matched
against the number grammar, so the work per line stays linear in its length
however it is malformed. ``split_*`` returns the well-formed rows and a quarantine of the
malformed ones with a reason; ``parse_*`` returns the well-formed rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import grammar as G

LAYOUTS = ("three_fields", "last_two_tokens", "last_token", "third_tab_field")


def _tokens(line: Column) -> Column:
    """Maximal runs of non-whitespace: one split, then the empty ends removed."""
    return F.array_remove(F.split(line, f"{G.WHITESPACE}+", -1), "")


def _integer(token: Column) -> Column:
    return token.rlike(rf"^{G.INTEGER}\z")


def _reason(line: Column, layout: str) -> Column:
    """Why a line that failed ``layout`` is malformed."""
    if layout == "third_tab_field":
        fields = F.split(line, "\t", -1)
        return (F.when(line.isNull(), F.lit("null_line"))
                .when(F.size(fields) < 3, F.lit("too_few_fields")).otherwise(F.lit("bad_value")))
    toks = _tokens(line)
    n = F.size(toks)
    if layout == "three_fields":
        return (F.when(line.isNull(), F.lit("null_line"))
                .when(n == 0, F.lit("empty"))
                .when(n != 3, F.lit("wrong_field_count"))
                .when(~_integer(toks[0]), F.lit("bad_id"))
                .when(~_integer(toks[1]), F.lit("bad_group"))
                .otherwise(F.lit("bad_value")))
    last = F.element_at(toks, -1)
    if layout == "last_token":
        return (F.when(line.isNull(), F.lit("null_line"))
                .when(n == 0, F.lit("empty")).otherwise(F.lit("bad_value")))
    return (F.when(line.isNull(), F.lit("null_line"))
            .when(n == 0, F.lit("empty"))
            .when(n < 2, F.lit("too_few_fields"))
            .when(~G.is_number(last), F.lit("bad_value"))
            .otherwise(F.lit("bad_group")))


def _checked(token: Column, pattern: str) -> Column:
    """The token when it is a whole match of ``pattern``, else null."""
    return F.when(token.rlike(rf"^{pattern}\z"), token)


def _cut(line: Column, layout: str) -> Column:
    """The pieces a layout reads: tab fields for ``third_tab_field``, else whitespace tokens."""
    # Tab fields stop at the fourth piece: only the third is read, and the
    # rest of a long line is not cut up.
    return F.split(line, "\t", 4) if layout == "third_tab_field" else _tokens(line)


def _parsed_columns(pieces: Column, layout: str) -> dict[str, Column]:
    """Parsed fields from a line's pieces; a field is null when the line does not fit.

    Only the short pieces are matched against the grammar, so a long line is
    scanned a fixed number of times whatever its content.
    """
    n = F.size(pieces)
    if layout == "third_tab_field":
        field = F.regexp_replace(F.element_at(pieces, 3),
                                 f"^{G.WHITESPACE_NO_TAB}+|{G.WHITESPACE_NO_TAB}+$", "")
        return {"value": G.to_double(F.when(n >= 3, _checked(field, G.NUMBER)))}
    if layout == "three_fields":
        fits = n == 3
        return {
            "id": G.to_long(F.when(fits, _checked(pieces[0], G.INTEGER))),
            "grp": G.to_long(F.when(fits, _checked(pieces[1], G.INTEGER))),
            "value": G.to_double(F.when(fits, _checked(pieces[2], G.NUMBER))),
        }
    last = F.when(n >= 1, _checked(F.element_at(pieces, -1), G.NUMBER))
    if layout == "last_two_tokens":
        fits = n >= 2
        return {
            "grp": G.to_long(F.when(fits, _checked(F.element_at(pieces, -2), G.INTEGER))),
            "value": G.to_double(F.when(fits, last)),
        }
    return {"value": G.to_double(last)}


def _with_parsed(lines: DataFrame, layout: str, line_col: str) -> tuple[DataFrame, list[str]]:
    """Lines with their parsed fields ``_p_<name>`` and the flag ``_ok``.

    The line is cut once per row: the pieces come out of a generator, which
    the optimizer does not inline into the filters and projections above it,
    so every field and check reads the same array instead of cutting again.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    cut = lines.select("*", F.explode(F.array(_cut(F.col(line_col), layout))).alias("_pieces"))
    parsed = _parsed_columns(F.col("_pieces"), layout)
    # An id or group too long for 64 bits is still an integer: its line counts, with a null in its place.
    pieces = F.col("_pieces")
    forms = {}
    if layout == "last_two_tokens":
        forms = {"grp": _checked(F.get(pieces, F.size(pieces) - 2), G.INTEGER)}
    elif layout == "three_fields":
        forms = {name: F.when(F.size(pieces) == 3, _checked(F.get(pieces, F.lit(i)), G.INTEGER)) for i, name in enumerate(["id", "grp"])}
    ok = None
    for c in (parsed | forms).values():
        ok = c.isNotNull() if ok is None else ok & c.isNotNull()
    with_fields = cut.withColumns({**{f"_p_{k}": v for k, v in parsed.items()}, "_ok": ok})
    return with_fields.drop("_pieces"), list(parsed)


def parse_measurements(lines: DataFrame, layout: str, keep: list[str] | None = None,
                       line_col: str = "line", on_error: str = "drop") -> DataFrame:
    """Readings parsed from raw lines in one of the ``LAYOUTS``.

    - ``three_fields``: exactly three tokens, integer id, integer group, number value.
    - ``last_two_tokens``: group and value are the last two tokens.
    - ``last_token``: the value is the last token.
    - ``third_tab_field``: the value is the third tab-separated field, blanks trimmed.

    ``keep`` names input columns to carry along (such as ``line_id``). With
    ``on_error='fail'`` a malformed line raises when the result is computed.
    """
    keep = list(keep or [])
    df, names = _with_parsed(lines, layout, line_col)
    if on_error == "fail":
        df = df.withColumn("_ok", F.when(F.col("_ok"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), F.col(line_col)))))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return df.where("_ok").select(*keep, *[F.col(f"_p_{n}").alias(n) for n in names])


def split_measurements(lines: DataFrame, layout: str, keep: list[str] | None = None,
                       line_col: str = "line", id_col: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """Well-formed readings and a quarantine ``(line_id, line, reason)`` of the rest.

    The quarantine carries ``id_col`` when the lines have one.
    """
    keep = list(keep or [])
    df, names = _with_parsed(lines, layout, line_col)
    good = df.where("_ok").select(*keep, *[F.col(f"_p_{n}").alias(n) for n in names])
    ids = [id_col] if id_col in lines.columns else []
    bad = df.where(~F.col("_ok")).select(
        *ids, line_col, _reason(F.col(line_col), layout).alias("reason"))
    return good, bad


def _kv_parts(line: Column) -> tuple[Column, Column, Column]:
    fields = F.split(line, ",", -1)
    return F.coalesce(F.size(fields) == 2, F.lit(False)), fields[0], fields[1]


def parse_key_values(lines: DataFrame, keep: list[str] | None = None, line_col: str = "line",
                     on_error: str = "drop") -> DataFrame:
    """``key,value`` records: exactly two comma-separated fields, kept exactly as written."""
    keep = list(keep or [])
    ok, key, value = _kv_parts(F.col(line_col))
    if on_error == "fail":
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), F.col(line_col))))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return lines.where(ok).select(*keep, key.alias("key"), value.alias("value"))


def split_key_values(lines: DataFrame, keep: list[str] | None = None, line_col: str = "line",
                     id_col: str = "line_id") -> tuple[DataFrame, DataFrame]:
    """Well-formed records and a quarantine ``(line_id, line, reason)`` of the rest.

    The quarantine carries ``id_col`` when the lines have one.
    """
    keep = list(keep or [])
    ok, key, value = _kv_parts(F.col(line_col))
    good = lines.where(ok).select(*keep, key.alias("key"), value.alias("value"))
    n_commas = F.size(F.split(F.col(line_col), ",", -1)) - 1
    reason = (F.when(F.col(line_col).isNull(), F.lit("null_line"))
              .when(n_commas == 0, F.lit("no_comma")).otherwise(F.lit("too_many_fields")))
    ids = [id_col] if id_col in lines.columns else []
    bad = lines.where(~ok).select(*ids, line_col, reason.alias("reason"))
    return good, bad


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of text files as a DataFrame with one string column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_measurements(spark, path: str, layout: str = "three_fields", on_error: str = "fail") -> DataFrame:
    """Readings from text files at ``path`` in one of the ``LAYOUTS``.

    By default a malformed line fails the job; ``on_error='drop'`` skips it.
    Use ``split_measurements`` on ``read_text_lines`` to keep a quarantine.
    """
    return parse_measurements(read_text_lines(spark, path), layout, on_error=on_error)


def read_key_values(spark, path: str, on_error: str = "fail") -> DataFrame:
    """``key, value`` records from text files of ``key,value`` lines at ``path``."""
    return parse_key_values(read_text_lines(spark, path), on_error=on_error)


def flag_measurements(lines: DataFrame, layout: str, keep: list[str] | None = None,
                      line_col: str = "line") -> DataFrame:
    """Every line with its parsed fields (null where malformed) and a ``well_formed`` flag.

    Lets one aggregate both summarise the good rows and count the rejected
    lines in a single pass over the input.
    """
    keep = list(keep or [])
    df, names = _with_parsed(lines, layout, line_col)
    return df.select(*keep, *[F.col(f"_p_{n}").alias(n) for n in names], F.col("_ok").alias("well_formed"))
