"""Post-text normalisation as native Column expressions.

Each step is a ``Column -> Column`` function built only from Spark SQL
built-ins, so a whole cleaning chain runs inside the JVM (no Python worker)
and stays a narrow, shuffle-free projection. Null input gives null output in
every step.

The cleaner (:func:`clean_text`) applies the steps in this fixed order, which
matters for the result:

1. :func:`strip_markup`        remove comments, script/style elements, tags
2. :func:`decode_entities`     decode character references once
3. :func:`strip_mentions_and_urls`
4. :func:`strip_www`
5. :func:`fold_case`
6. :func:`expand_negations`
7. letters only + 8. words of two or more letters, joined by single spaces
"""

from __future__ import annotations

import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# -- patterns (Java regex syntax) ---------------------------------------------

# One left-to-right pass: comments, script/style elements with their content,
# then any tag that starts with a letter, '/', '!' or '?'.
MARKUP_PATTERN = (
    r"(?is)<!--.*?-->"
    r"|<(script|style)(?:[\s/][^>]*)?>.*?</\1\s*>"
    r"|<[a-z/!?][^>]*>"
)

# A user mention, or a lower-case http(s) link running to the next space.
MENTION_OR_URL_PATTERN = r"@[A-Za-z0-9_]+|https?://[^ ]+"

# 'www', any one character but a newline, then the following non-spaces.
WWW_PATTERN = r"www[^\n][^ ]+"

# The English negative contractions the cleaner expands: these stems take
# "<stem> not"; "won't" becomes "will not" and "can't" becomes "can not".
NEGATION_STEMS = [
    "is",
    "are",
    "was",
    "were",
    "have",
    "has",
    "had",
    "would",
    "do",
    "does",
    "did",
    "could",
    "should",
    "might",
    "must",
]

# "Whole word" means no ASCII letter, digit or underscore directly around it.
_WORD_CHAR = "[a-z0-9_]"
_BEFORE = f"(?<!{_WORD_CHAR})"
_AFTER = f"(?!{_WORD_CHAR})"

# Character references: decimal, hexadecimal or named, always closed by ';'.
# The split pattern covers the whole string: a reference, a run of text with
# no '&', or a lone '&'.
_REFERENCE_SPLIT = r"&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);|[^&]+|&"

# Named references from the HTML standard, taken from Python's own copy of the
# list; only the forms closed by ';' are decoded.
NAMED_REFERENCES = {
    "&" + name: value for name, value in html.entities.html5.items() if name.endswith(";")
}
# The table as one JSON text: a single literal that Spark folds into a
# constant map while planning, instead of thousands of literal nodes.
_NAMED_REFERENCES_JSON = json.dumps(NAMED_REFERENCES, ensure_ascii=True)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_markup(c: Column | str) -> Column:
    """Remove HTML comments, script/style elements and tags, keeping the text
    between them with nothing inserted (``<b>so</b><i>good</i>`` -> ``sogood``).
    Text without ``<`` is returned as it is without running the regex."""
    c = _col(c)
    return F.when(F.instr(c, "<") > 0, F.regexp_replace(c, MARKUP_PATTERN, "")).otherwise(c)


def _code_point(n: Column) -> Column:
    """The one-character string for code point ``n`` (any valid value)."""
    # The decoder would take U+FEFF for a byte-order mark and drop it.
    return F.when(n == 0xFEFF, F.lit("\uFEFF")).otherwise(F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32"))


def _valid_code_point(n: Column) -> Column:
    return (n > 0) & (n <= 0x10FFFF) & ~n.between(0xD800, 0xDFFF)


def _decode_piece(p: Column, names: Column) -> Column:
    is_ref = p.startswith("&") & p.endswith(";") & (F.length(p) > 2)
    is_hex = is_ref & (p.startswith("&#x") | p.startswith("&#X"))
    is_dec = is_ref & p.startswith("&#") & ~is_hex
    body = F.substring(p, 3, F.length(p))  # after '&#'
    body = F.substring(body, 1, F.length(body) - 1)  # drop ';'
    hex_digits = F.regexp_replace(F.substring(body, 2, F.length(body)), "^0+", "")
    dec_digits = F.regexp_replace(body, "^0+", "")
    hex_value = F.when(
        (F.length(hex_digits) > 0) & (F.length(hex_digits) <= 6),
        F.conv(hex_digits, 16, 10).cast("bigint"),
    )
    dec_value = F.when(
        (F.length(dec_digits) > 0) & (F.length(dec_digits) <= 7),
        dec_digits.cast("bigint"),
    )
    value = F.when(is_hex, hex_value).when(is_dec, dec_value)
    numeric = F.when(_valid_code_point(value), _code_point(value))
    named = F.try_element_at(names, p)
    return F.when(is_hex | is_dec, F.coalesce(numeric, p)).when(
        is_ref, F.coalesce(named, p)
    ).otherwise(p)


def decode_entities(c: Column | str) -> Column:
    """Decode HTML character references once, left to right.

    ``&#N;``, ``&#xH;`` become that code point and ``&name;`` its characters
    from the HTML standard's list. Decoded output is never decoded again, so
    ``&amp;lt;`` gives ``&lt;``. References to zero, surrogates or code points
    above U+10FFFF, unknown names and references without ``;`` stay unchanged.
    Text without ``&`` skips the work entirely.
    """
    c = _col(c)
    names = F.from_json(F.lit(_NAMED_REFERENCES_JSON), "map<string,string>")
    pieces = F.regexp_extract_all(c, F.lit(_REFERENCE_SPLIT), 0)
    decoded = F.array_join(F.transform(pieces, lambda p: _decode_piece(p, names)), "")
    return F.when(F.instr(c, "&") > 0, decoded).otherwise(c)


def repair_encoding(c: Column | str) -> Column:
    """Remove one leading byte-order mark (U+FEFF) and turn each replacement
    character (U+FFFD) into ``?``."""
    c = _col(c)
    return F.replace(F.regexp_replace(c, "^\uFEFF", ""), F.lit("\uFFFD"), F.lit("?"))


def strip_mentions_and_urls(c: Column | str) -> Column:
    """Delete ``@name`` mentions and lower-case ``http(s)://`` links, which run
    through newlines up to the next space. ``HTTP://X`` stays."""
    return F.regexp_replace(_col(c), MENTION_OR_URL_PATTERN, "")


def strip_www(c: Column | str) -> Column:
    """Delete ``www``, any one character but a newline, and the following
    non-spaces. The match may start inside a word (``awww that is`` -> ``a is``)."""
    return F.regexp_replace(_col(c), WWW_PATTERN, "")


def fold_case(c: Column | str) -> Column:
    """Lower-case per character with the Unicode default mapping, independent
    of context: U+0130 becomes ``i`` alone and a capital sigma always becomes
    ``σ`` (the JVM would otherwise add a combining dot or pick a final sigma)."""
    return F.lower(F.translate(_col(c), "İΣ", "iσ"))


def expand_negations(c: Column | str) -> Column:
    """Expand whole-word negative contractions (ASCII apostrophe only) in
    lower-cased text: ``don't`` -> ``do not``, ``won't`` -> ``will not``,
    ``can't`` -> ``can not``. ``ain't``, ``needn't`` and ``don’t`` stay."""
    c = _col(c)
    stems = "|".join(NEGATION_STEMS)
    out = F.regexp_replace(c, f"{_BEFORE}({stems})n't{_AFTER}", "$1 not")
    out = F.regexp_replace(out, f"{_BEFORE}won't{_AFTER}", "will not")
    out = F.regexp_replace(out, f"{_BEFORE}can't{_AFTER}", "can not")
    return F.when(F.instr(c, "n't") > 0, out).otherwise(c)


def letters_only(c: Column | str) -> Column:
    """Replace every code point other than A-Z and a-z with one space."""
    return F.regexp_replace(_col(c), "[^A-Za-z]", " ")


def drop_short_words(c: Column | str, min_len: int = 2) -> Column:
    """Split at runs of ASCII white space, keep pieces of ``min_len`` or more
    code points in order, and join them with single spaces."""
    pieces = F.split(_col(c), "[ \t\n\r\f]+")
    return F.array_join(F.filter(pieces, lambda p: F.length(p) >= min_len), " ")


def words_of_letters(c: Column | str, min_len: int = 2) -> Column:
    """Steps 7 and 8 of the cleaner fused: the maximal runs of ``min_len`` or
    more a-z letters, in order, joined by single spaces."""
    return F.array_join(F.regexp_extract_all(_col(c), F.lit(f"[a-z]{{{min_len},}}"), 0), " ")


def clean_text(c: Column | str) -> Column:
    """The sentiment cleaner: markup, references, mentions, links and noise
    removed, leaving lower-case ASCII words of two or more letters joined by
    single spaces (empty when no word survives, null for null).

    Repairing the encoding is left out on purpose: a leading byte-order mark
    and U+FFFD are not letters, so the final step blanks them either way.
    """
    out = strip_markup(c)
    out = decode_entities(out)
    out = strip_mentions_and_urls(out)
    out = strip_www(out)
    out = fold_case(out)
    out = expand_negations(out)
    return words_of_letters(out)


def trim_space(c: Column) -> Column:
    """Remove outer white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def keyword_pattern(keyword: Column | str) -> Column:
    """Regex that finds a keyword as a whole phrase in case-folded text: the
    keyword is trimmed, case-folded and quoted literally, and must have no
    ASCII letter, digit or underscore directly before or after it. For a
    literal keyword the whole expression folds to one constant pattern."""
    kw = F.lit(keyword) if isinstance(keyword, str) else keyword
    quoted = F.replace(fold_case(trim_space(kw)), F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return F.concat(F.lit(_BEFORE + r"\Q"), quoted, F.lit(r"\E" + _AFTER))


def mentions_keyword(text: Column | str, keyword: Column | str) -> Column:
    """True when ``text`` contains ``keyword`` as a whole phrase in any case
    (``#Health`` and ``health-care`` match ``health``; ``healthy`` does not).
    Null text never matches."""
    text = _col(text)
    return F.coalesce(F.regexp_like(fold_case(text), keyword_pattern(keyword)), F.lit(False))
