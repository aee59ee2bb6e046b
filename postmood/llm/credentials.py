"""Find credentials in documents, also those that only show in combination.

Assigned secrets, access keys and long hexadecimal strings count on their own.
Other parts are weak: a user name, a service address or a random-looking string
is common in clean text. Such a part is reported only when the parts that
complete it stand within REACH characters of it in the same document.

All parts of a document are found in its own row, so the interval join of
access identifiers, secrets and endpoints runs inside the row, over the parts
in order of their places. Each weak part looks up the nearest complement on
either side by binary search, however many parts lie between or inside them. An
address can also hold the parts that complete it. Nothing is shuffled, and
everything is a Spark SQL expression.

A null text counts as an empty one. Repeated rows give repeated results; other
columns are left out.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters between two parts of one credential.
REACH = 200

#: What counts on its own, in the order of equal places: a pattern, and the
#: group that must have so many characters.
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

#: What counts only beside its complements.
WEAK = {
    "user": (r"""(?i)\b(?:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", 0, 8),
    "endpoint": (r"""(?i)\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\x00-\x20"'<>]+""", 0, 10),
    "opaque": (
        r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}",
        0,
        20,
    ),
}
KINDS = [*BASE, *WEAK]

#: For each weak kind, the roles that must all be near.
NEEDS = {"user": ("secret",), "endpoint": ("secret", "identifier"), "opaque": ("identifier",)}
ROLES = {"identifier": ("access", "user"), "secret": ("assign", "hex", "opaque")}

#: The same for parts inside an address, where random-looking strings are common.
INSIDE = {"identifier": ("access", "user"), "secret": ("assign", "hex")}

#: Matches handled at once. Appending to an array copies it, so long texts are
#: worked through in slices.
SLICE = 1024

_PART = "struct<start: int, kind: int, end: int>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out only once."""
    return F.transform(F.array(value), use)[0]


def _by_slice(values: Column, use: Callable[[Column, Column], Column]) -> Column:
    """What `use` makes of each slice of a filled array and of all that comes
    before that slice, as an array."""
    slices = F.sequence(F.lit(0), ((F.size(values) - 1) / SLICE).cast("int"))
    return F.transform(slices, lambda at: use(F.slice(values, at * SLICE + 1, F.lit(SLICE)), F.slice(values, F.lit(1), at * SLICE)))


def _parts(text: Column, kind: str) -> Column:
    """Places of the non-overlapping matches of a kind, from the left."""
    pattern, group, least = (BASE | WEAK)[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = matches if not group else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # The text between the matches tells where each of them begins.
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("size"),
        F.transform(sized, F.length).alias("counted"),
    )
    none = F.expr(f"cast(array() as array<{_PART}>)")

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.coalesce(piece["size"], F.lit(0))
        part = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(piece["counted"] >= least, F.array_append(done["found"], part)).otherwise(done["found"]).alias("found"),
        )

    def placed(some: Column, earlier: Column) -> Column:
        begin = F.aggregate(earlier, F.lit(0), lambda at, piece: at + piece["gap"] + piece["size"])
        return F.aggregate(some, F.struct(begin.alias("at"), none.alias("found")), step, lambda done: done["found"])

    found = _once(pieces, lambda pieces: F.flatten(_by_slice(pieces, placed)))
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def _places(parts: Column) -> Column:
    """Where the parts of each role start and where they end, both ascending."""
    fields = []
    for role, kinds in ROLES.items():
        own = F.filter(parts, lambda x: x["kind"].isin([KINDS.index(kind) for kind in kinds]))
        fields.append(F.transform(own, lambda x: x["start"]).alias(f"{role}_starts"))
        fields.append(F.sort_array(F.transform(own, lambda x: x["end"])).alias(f"{role}_ends"))
        inner = F.filter(parts, lambda x: x["kind"].isin([KINDS.index(kind) for kind in INSIDE[role]]))
        fields.append(F.transform(inner, lambda x: x["start"]).alias(f"inner_{role}_starts"))
    return F.struct(*fields)


def _first_from(values: Column, low: Column) -> Column:
    """The first of the ascending values that is not below `low`, or null."""
    steps = F.array(*(F.lit(1 << x) for x in range(28, -1, -1)))  # no text has 2^29 parts
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(values, at + step - 1) < low, at + step).otherwise(at))
    return F.get(values, below)


def _near(part: Column, places: Column, role: str) -> Column:
    """Whether a part with the role ends or starts in reach, apart from this one,
    or begins inside it if this is an address."""
    before = _first_from(places[f"{role}_ends"], part["start"] - REACH) <= part["start"]
    after = _first_from(places[f"{role}_starts"], part["end"]) <= part["end"] + REACH
    inside = (part["kind"] == KINDS.index("endpoint")) & (_first_from(places[f"inner_{role}_starts"], part["start"]) < part["end"])
    return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False)) | F.coalesce(inside, F.lit(False))


def _linked(parts: Column) -> Column:
    """The parts that count: all strong ones, and each weak one whose
    complements are near. `parts` are in order of their places."""

    def counts(part: Column, places: Column) -> Column:
        complete = [
            (part["kind"] == KINDS.index(kind)) & reduce(Column.__and__, [_near(part, places, role) for role in roles])
            for kind, roles in NEEDS.items()
        ]
        return (part["kind"] < len(BASE)) | reduce(Column.__or__, complete)

    return _once(_places(parts), lambda places: F.filter(parts, lambda part: counts(part, places)))


def _named(parts: Column) -> Column:
    """The parts as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(parts, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))),
        ",",
    )


def _found(documents: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """`parts`, and the columns `keep` under names that clash with nothing."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select(
        *(F.col(name).alias(f"kept_{at}") for at, name in enumerate(keep)),
        F.sort_array(F.concat(*(_parts(text, kind) for kind in KINDS))).alias("parts"),
    )
    return found.withColumn("parts", F.when(F.size("parts") > 0, _linked(F.col("parts"))).otherwise(F.col("parts")))


def find_credentials(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns `keep` of each document and `parts`: start and end (in
    characters, end exclusive) and kind (its place in KINDS) of each part of a
    credential, in order of start and kind."""
    return _found(documents, keep).select(*(F.col(f"kept_{at}").alias(name) for at, name in enumerate(keep)), "parts")


def mask_credentials(documents: DataFrame) -> DataFrame:
    """All documents with their columns, every credential in `text` masked and
    `n_chars`, if there is one, counted anew."""
    names = documents.columns
    text = mask(F.col(f"kept_{names.index('text')}"), F.col("parts"))
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return _found(documents, tuple(names)).select(*(new.get(name, F.col(f"kept_{at}")).alias(name) for at, name in enumerate(names)))


def mask(text: Column, parts: Column, label: str = "[credential]") -> Column:
    """The text with each stretch that parts cover replaced by a label."""
    last_end = lambda some: F.aggregate(some, F.lit(0), lambda at, part: F.greatest(at, part["end"]))

    def masked(some: Column, earlier: Column) -> Column:
        """The text from the end of the earlier parts to the end of these."""
        return _once(last_end(earlier), lambda begin: _once(F.substring(text, begin + 1, last_end(some) - begin), lambda own: joined(some, begin, own)))

    def joined(some: Column, begin: Column, own: Column) -> Column:
        def step(done: Column, part: Column) -> Column:
            between = F.substring(own, done["at"] - begin + 1, part["start"] - done["at"])
            return F.struct(
                F.greatest(done["at"], part["end"]).alias("at"),
                F.when(part["start"] >= done["at"], F.array_append(F.array_append(done["kept"], between), F.lit(label)))
                .otherwise(done["kept"])
                .alias("kept"),
            )

        start = F.struct(begin.alias("at"), F.expr("cast(array() as array<string>)").alias("kept"))
        return F.aggregate(some, start, step, lambda done: F.array_join(done["kept"], ""))

    rest = F.substring(text, last_end(parts) + 1, F.length(text))
    return F.when(F.size(parts) > 0, F.concat(F.array_join(_by_slice(parts, masked), ""), rest)).otherwise(text)


def run_credentials(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: how many of each strong kind, a digest of
    their places, and the places of all parts."""
    found = find_credentials(spark.read.parquet(os.path.join(tables, "documents.parquet")))
    number = lambda kind: F.size(F.filter("parts", lambda x: x["kind"] == KINDS.index(kind))).cast("bigint")
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(_named(F.filter("parts", lambda x: x["kind"] < len(BASE))), 256).alias("base_sha256"),
        _named(F.col("parts")).alias("spans"),
    )
