"""SQL builders that find and replace text spans with built-in functions in near-linear time."""

from __future__ import annotations

CONTEXT_LENGTH = 80


def sql_let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings, each evaluated once and visible to later bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def matches(text: str, pattern: str, kind: str) -> str:
    """Build SQL that returns the leftmost non-overlapping matches as an array of structs.

    Each struct holds the ``kind``, the matched ``value``, ``start`` and ``end`` in code points,
    ``byte_start`` and ``byte_end``, and the context ``before`` and ``after``. Offsets are prefix
    sums of the match and gap lengths, since searching for each match would take quadratic time.
    """

    def ends_sql(fn: str) -> str:
        return _prefix_scan(
            f"transform(hits, (hit, i) -> {fn}(gaps[i]) + {fn}(hit))", "{} + {}"
        )

    structs = f"""transform(hits, (hit, i) -> named_struct(
        'start', ends[i] - length(hit),
        'end', ends[i],
        'byte_start', byte_ends[i] - octet_length(hit),
        'byte_end', byte_ends[i],
        'kind', '{kind}',
        'value', hit,
        'before', right(gaps[i], {CONTEXT_LENGTH}),
        'after', left(gaps[i + 1], {CONTEXT_LENGTH})))"""
    gaps = f"split({text}, r'{pattern}')"
    spans = sql_let(
        structs, gaps=gaps, ends=ends_sql("length"), byte_ends=ends_sql("octet_length")
    )
    hits = f"regexp_extract_all({text}, r'{pattern}', 0)"
    return sql_let(f"if(size(hits) > 0, {spans}, array())", hits=hits)


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Build SQL that replaces ``spans``, which must be sorted by ``byte_start`` and may overlap.

    ``replacement`` is a SQL expression evaluated for each span that covers new bytes. It can refer
    to ``span`` and to ``further``, the number of newly covered bytes.
    """
    segment_sql = sql_let(
        f"""concat(
            CAST(substring(data, done + 1, span.byte_start - done) AS STRING),
            if(further > 0, {replacement}, ''))""",
        done="coalesce(get(covered, i - 1), 0)",
        further="span.byte_end - greatest(span.byte_start, done)",
    )
    replaced_sql = sql_let(
        f"""concat(
            array_join(transform({spans}, (span, i) -> {segment_sql}), ''),
            CAST(substring(data, element_at(covered, -1) + 1) AS STRING))""",
        data=f"CAST({text} AS BINARY)",
        covered=_prefix_scan(f"{spans}.byte_end", "greatest({}, {})"),
    )
    return f"if(size({spans}) > 0, {replaced_sql}, {text})"


def _prefix_scan(numbers: str, op_template: str) -> str:
    """Build SQL for the running sums or maxima of a non-empty array (Hillis-Steele scan)."""
    combined = op_template.format(
        "total", "coalesce(get(totals, j - shiftleft(1, level)), 0)"
    )
    scan = f"""aggregate(
        sequence(0, CAST(log2(size(numbers)) AS INT)),
        CAST(numbers AS ARRAY<INT>),
        (totals, level) -> transform(totals, (total, j) -> {combined}))"""
    return sql_let(scan, numbers=numbers)
