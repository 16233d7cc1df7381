"""PII detection and masking in pure Spark SQL, without a shuffle.

Regular expressions find candidate spans, validators check them, and context keywords raise or lower their score. When a
grouped number may run into the text after it, the pattern matches only its prefix, and the checksum determines its end.
The cost per text stays near-linear regardless of its length or span count: no pattern rescans a long run of characters,
and offsets are prefix sums of the lengths of the matches and the gaps between them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

DEFAULT_MIN_SCORE = 0.5

# Context window before and after a span, in characters, and the score adjustment (out of 100) for a keyword in it.
_CONTEXT_BEFORE = 40
_CONTEXT_AFTER = 20
_CONTEXT_POINTS = 30


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name``, evaluating it once however often ``body`` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _digit_check_sql(min_digits: int, max_digits: int, check: str = "true") -> str:
    only_digits = "regexp_replace(_match, '[^0-9]', '')"
    return _let(
        "_digits",
        only_digits,
        f"if(length(_digits) BETWEEN {min_digits} AND {max_digits}, {check}, false)",
    )


_LUHN = """aggregate(
    transform(split(reverse(_digits), ''), (_digit, _place) -> int(_digit) * (1 + _place % 2)),
    0, (_sum, _value) -> _sum + if(_value > 9, _value - 9, _value)) % 10 = 0"""

_MOD_97 = """aggregate(
    split(replace(substr(_match, 5) || left(_match, 4), ' '), ''),
    0, (_rest, _sign) -> (_rest * if(_sign <= '9', 10, 100) + int(conv(_sign, 36, 10))) % 97) = 1"""

# Maps IBAN length (excluding spaces) to the country codes that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_IBAN_LENGTH = " ".join(
    [
        "CASE",
        *(
            f"WHEN contains('{codes}', left(_match, 2)) THEN _size = {size}"
            for size, codes in _IBAN_LENGTHS.items()
        ),
        "ELSE _size >= 15 END",
    ]
)

_VALID_IBAN = _let(
    "_size", "length(replace(_match, ' '))", f"if({_IBAN_LENGTH}, {_MOD_97}, false)"
)

# Four-digit issuer prefixes of the card networks, and the digit groupings used to print card numbers.
_CARD_ISSUERS = "2(?:2[2-9]|[3-6][0-9]|7[0-2])[0-9]|[3-6][0-9]{3}"
_CARD_LAYOUTS = (
    r"^\d{4}(?:\d+|([ -])\d{6}\1\d{4,5}|([ -])\d{4}\2\d{4}\2\d{4}(?:\2\d{3})?)$"
)

_VALID_CARD = (
    f"if(_match RLIKE r'{_CARD_LAYOUTS}', {_digit_check_sql(14, 19, _LUHN)}, false)"
)

_VALID_OCTETS = r"forall(split(_match, r'\.'), _part -> coalesce(try_cast(_part AS int) <= 255, false))"

_VALID_SSN = "_match NOT RLIKE '^(000|666|9)|-00-|-0000'"


@dataclass(frozen=True)
class Detector:
    """Detection rule for one PII kind. ``confirmed`` is a SQL predicate on ``_match``; ``points`` is a 0-100 base score.

    With a ``continuation``, ``pattern`` matches only the prefix of a span. The span is then extended by the longest
    sequence of whole groups from the continuation match that passes validation.
    """

    kind: str
    pattern: str
    confirmed: str
    points: int
    supporting_words: str
    opposing_words: str = "order|invoice|serial|tracking|isbn|part|sku|version"
    worth_trying: str = "_has_digit"
    continuation: str | None = None


_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|expires|karte|carte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"

# These four base scores are high enough that context cannot push them below the default threshold.
BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        90,
        "email|e-mail|mail|contact|write|courriel|correo",
        "placeholder|dummy|sample",
        worth_trying="contains(_text, '@')",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _VALID_OCTETS,
        80,
        "ip|address|host|server|client|login",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _digit_check_sql(14, 19, _LUHN),
        85,
        _CARD_WORDS,
    ),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _digit_check_sql(10, 15), 80, _PHONE_WORDS
    ),
)

DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}",
        _VALID_IBAN,
        85,
        "iban|account|bank|transfer|konto|compte|cuenta",
        continuation=r"(?: ?[A-Z0-9]){11,30}\b",
    ),
    Detector(
        "grouped_card",
        rf"(?<![0-9])(?:{_CARD_ISSUERS})",
        _VALID_CARD,
        70,
        _CARD_WORDS,
        continuation=r"(?:[ -]?[0-9]){10,15}(?![0-9])",
    ),
    Detector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _VALID_SSN,
        60,
        "ssn|social security",
    ),
    Detector(
        "local_phone",
        r"(?<![\w+.-])\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![\w-])",
        _digit_check_sql(7, 12),
        30,
        _PHONE_WORDS,
    ),
)


def find_pii(
    docs: DataFrame, *, text: str = "text", min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Add a ``pii`` column of the spans scoring at least ``min_score``. Null or empty text yields no spans.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score`` from 0 to 1. Spans
    are sorted by start, then by ``DETECTORS`` order. Matches of a base kind are leftmost and non-overlapping, and
    substrings of an invalid match are not retried; a card number among other digits is a ``grouped_card`` instead.
    Spans of the base kinds are always reported; others are dropped if contained in an earlier span.

    Duplicate rows are preserved, empty input gives empty output, and an existing ``pii`` column is overwritten.
    """
    output_sql = f"""transform(
        filter(_spans, (_span, _i) -> _span.rank < {len(BASE_DETECTORS)} OR _span.end > _reach[_i]),
        _span -> named_struct(
            'kind', _span.kind,
            'start', {_unpack_code_points("_span.start")},
            'end', {_unpack_code_points("_span.end")},
            'score', _span.score))"""
    return docs.withColumn("pii", _bind_spans(text, min_score, output_sql))


def mask_pii(
    docs: DataFrame, *, text: str = "text", min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Replace each span that ``find_pii`` detects, or each run of overlapping spans, with a tag such as ``<EMAIL>``.

    Everything else is unchanged, including null and empty texts.
    """
    prev_end, start, last_end = (
        _unpack_bytes(offset)
        for offset in ("_reach[_i]", "_span.start", "element_at(_reach, -1)")
    )
    # Slice by byte offset, because indexing a string by character is O(n).
    masked_sql = f"""array_join(
            transform(_spans, (_span, _i) -> if(
                _span.start < _reach[_i],
                '',
                string(substr(_bytes, {prev_end} + 1, {start} - {prev_end})) || '<' || upper(_span.kind) || '>')),
            '')
        || string(substr(_bytes, {last_end} + 1))"""
    return docs.withColumn(
        text, _bind_spans(text, min_score, _let("_bytes", "binary(_text)", masked_sql))
    )


def _bind_spans(text: str, min_score: float, body: str) -> Column:
    """Bind ``_text``, its sorted ``_spans`` and ``_reach`` in ``body``. ``_reach[i]`` is the max end of the first i spans."""
    detector_exprs = ", ".join(
        _detector_spans_sql(rank, detector, min_score)
        for rank, detector in enumerate(DETECTORS)
    )
    spans = _let(
        "_has_digit", "_text RLIKE '[0-9]'", f"sort_array(concat({detector_exprs}))"
    )
    running_max_end = _prefix_scan_sql(
        "array(0L) || transform(_spans, _span -> _span.end)", "greatest(_a, _b)"
    )
    bound_body = _let("_spans", spans, _let("_reach", running_max_end, body))
    return expr(_let("_text", f"make_valid_utf8(string(`{text}`))", bound_body))


def _detector_spans_sql(rank: int, detector: Detector, min_score: float) -> str:
    """Build SQL for one detector's spans. ``_confirmed`` holds each match's span text, or null if validation fails."""
    pattern = f"r'{detector.pattern}'"
    validated = f"transform(_matches, _match -> if({detector.confirmed}, _match, NULL))"
    if detector.continuation:
        pattern = f"r'{detector.pattern}(?=({detector.continuation}))'"
        candidates = "transform(_groups, (_group, _last) -> _start || array_join(slice(_groups, 1, _last + 1), ''))"
        longest = (
            f"try_element_at(filter({candidates}, _match -> {detector.confirmed}), -1)"
        )
        best_match = _let("_groups", "split(_rest, '(?=[ -])')", longest)
        validated = f"zip_with(_matches, regexp_extract_all(_text, {pattern}, 1), (_start, _rest) -> {best_match})"
        validated = f"if(size(_matches) > 0, {validated}, array())"
    context = f"lower(right(_gaps[_i], {_CONTEXT_BEFORE}) || ' ' || left(_gaps[_i + 1], {_CONTEXT_AFTER}))"
    context_sign = rf"""int(_context RLIKE r'\b({detector.supporting_words})\b')
        - int(_context RLIKE r'\b({detector.opposing_words})\b')"""
    score = f"least({detector.points} + {_CONTEXT_POINTS} * {_let('_context', context, context_sign)}, 100) / 100"
    scored_spans = f"""filter(
        transform(_matches, (_match, _i) -> named_struct(
            'start', _ends[_i] - {_packed_length("_match")},
            'rank', {rank},
            'end', _ends[_i] - {_packed_length("_match")} + {_packed_length("_confirmed[_i]")},
            'kind', '{detector.kind}',
            'score', if(_confirmed[_i] IS NOT NULL, {score}, NULL))),
        _span -> _span.score >= {min_score}D)"""
    ends = _prefix_scan_sql(
        f"transform(_matches, (_match, _i) -> {_packed_length('_gaps[_i]')} + {_packed_length('_match')})",
        "_a + _b",
    )
    with_offsets = _let(
        "_gaps", f"split(_text, {pattern})", _let("_ends", ends, scored_spans)
    )
    with_validation = _let(
        "_confirmed",
        validated,
        f"if(exists(_confirmed, _span -> _span IS NOT NULL), {with_offsets}, array())",
    )
    with_matches = _let(
        "_matches", f"regexp_extract_all(_text, {pattern}, 0)", with_validation
    )
    return f"if({detector.worth_trying}, {with_matches}, array())"


def _prefix_scan_sql(values: str, combine_sql: str) -> str:
    """Build SQL for a prefix scan of a non-empty long array, where ``combine_sql`` combines ``_a`` and ``_b``.

    Each pass combines every element with an earlier one and doubles the stride, so n elements take log n passes.
    """
    shifted = (
        "slice(array_repeat(0L, shiftleft(1, _pass)) || _totals, 1, size(_totals))"
    )
    scan_sql = f"""aggregate(
        sequence(0, int(log2(size(_values)))),
        _values, (_totals, _pass) -> zip_with(_totals, {shifted}, (_a, _b) -> {combine_sql}))"""
    return _let("_values", values, scan_sql)


def _packed_length(text: str) -> str:
    """Build SQL that packs a length into one long: code points in the high 32 bits, bytes in the low 32.

    Offsets use the same encoding.
    """
    return f"(shiftleft(bigint(length({text})), 32) + octet_length({text}))"


def _unpack_code_points(offset: str) -> str:
    return f"int(shiftright({offset}, 32))"


def _unpack_bytes(offset: str) -> str:
    return f"int({offset} & {2**32 - 1})"
