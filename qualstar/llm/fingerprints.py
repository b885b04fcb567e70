"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup table. Each paragraph's digest is added to three
cells, which hold a count and the exclusive or of digests and of their checks. Subtracting two
tables cancels the shared paragraphs. A cell left with a single digest gives it away; taking it
out of its other cells frees further ones, until all differing digests are recovered. If some
remain stuck, both texts are hashed anew into tables of twice the size. Long texts have many small tables.

Everything here is a column expression, so nothing is shuffled and no Python runs on the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells in each of the three parts of the smallest table, which is also the fingerprint.
PART_CELLS = 8
#: Sizes that are tried, each twice the last; with room to spare a size fails very rarely.
SIZES = 5
#: Paragraphs of both texts that share a table when two texts are compared, and how often they can
#: be dealt into four times as many groups.
GROUP = 32
LEVELS = 12
#: Lines end a paragraph. So do sentences that end in these letters, which cuts long lines into
#: pieces of a few sentences at the same places in every version of a text.
BREAKS = r"\n|(?<=[a-h][.!?])\s"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _cell(n: Column, digest: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digest.alias("digest"), check.alias("check"))


def _minus(a: Column, b: Column) -> Column:
    return _cell(a["n"] - b["n"], a["digest"].bitwiseXOR(b["digest"]), a["check"].bitwiseXOR(b["check"]))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def paragraphs(text: Column) -> Column:
    """Distinct digests of the paragraphs of a text that are not empty; none if it is null."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda x: x != "")
    return F.array_distinct(F.transform(parts, lambda x: F.xxhash64(x)))


def _placed(digests: Column, sign: int, size: Column) -> Column:
    """Every digest as a cell of its own, with its place in each of three parts of `size` cells."""

    def place(d: Column) -> Column:
        at = F.array(*[F.pmod(F.xxhash64(d, size, F.lit(k)), size).cast("int") + F.lit(k) * size for k in range(3)])
        return F.struct(_cell(F.lit(sign), d, _check(d)).alias("cell"), at.alias("at"))

    return F.transform(digests, place)


def _remove(table: Column, placed: Column) -> Column:
    """Take the placed digests out of the cells of a table."""
    return F.transform(
        table, lambda cell, i: F.aggregate(F.filter(placed, lambda p: F.array_contains(p["at"], i)), cell, lambda c, p: _minus(c, p["cell"]))
    )


def table(digests: Column, size: Column) -> Column:
    """The lookup table of a set of digests: three parts of `size` cells (n, digest, check)."""
    zero = F.lit(0).cast("long")
    return _let(_placed(digests, -1, size), lambda p: _remove(F.array_repeat(_cell(F.lit(0), zero, zero), 3 * size), p))


def _peel(difference: Column, size: Column, rounds: Column) -> Column:
    """Digests recovered from a difference of tables, or null if some are stuck. Every round takes
    out all the digests that stand alone in a cell."""

    def alone(c: Column) -> Column:
        return (F.abs(c["n"]) == 1) & (_check(c["digest"]) == c["check"])

    def take(state: Column) -> Column:
        def without(found: Column) -> Column:
            digests = F.transform(found, lambda c: c["digest"])
            plus = _placed(F.transform(F.filter(found, lambda c: c["n"] == 1), lambda c: c["digest"]), 1, size)
            minus = _placed(F.transform(F.filter(found, lambda c: c["n"] == -1), lambda c: c["digest"]), -1, size)
            return _let(F.concat(plus, minus), lambda p: F.struct(_remove(state["cells"], p).alias("cells"), F.concat(state["found"], digests).alias("found")))

        return _let(F.array_distinct(F.filter(state["cells"], alone)), lambda found: F.when(F.size(found) > 0, without(found)).otherwise(state))

    start = F.struct(difference.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    end = F.aggregate(F.sequence(F.lit(1), rounds), start, lambda state, _: take(state))
    return _let(end, lambda e: F.when(F.forall(e["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0)), e["found"]))


def _groups(digests: Column, total: Column) -> Column:
    """The digests dealt into groups by their bits, four times as many at every level, until
    sets of `total` digests have at most about GROUP to a group."""

    def split(groups: Column, level: int) -> Column:
        def deal(group: Column) -> Column:
            return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: F.filter(group, lambda d: F.shiftright(d, 2 * level).bitwiseAND(3) == k))

        return F.flatten(F.transform(groups, deal))

    groups = F.array(digests)
    for level in range(LEVELS):
        groups = _let(groups, lambda g: F.when(total > GROUP * 4**level, split(g, level)).otherwise(g))
    return groups


def _differing(a: Column, b: Column) -> Column:
    """Digests that only one of two small sets has. The first size tried has a cell for every
    second paragraph; each failure doubles it. Should all sizes fail, the sets are compared outright."""
    total = F.size(a) + F.size(b)
    least = F.greatest(F.lit(0), F.ceil(F.log2((total + 1) / (6 * PART_CELLS)))).cast("int")
    rounds = (F.ceil(F.log2(total + 2)) + 6).cast("int")

    def attempt(step: Column) -> Column:
        size = (F.lit(PART_CELLS) * F.pow(F.lit(2), least + step)).cast("int")
        return _let(size, lambda n: _peel(F.zip_with(table(a, n), table(b, n), _minus), n, rounds))

    found = F.aggregate(F.sequence(F.lit(0), F.lit(SIZES - 1)), F.lit(None).cast("array<bigint>"), lambda done, k: F.coalesce(done, attempt(k)))
    return F.when(total == 0, F.array().cast("array<bigint>")).otherwise(F.coalesce(found, F.concat(F.array_except(a, b), F.array_except(b, a))))


def differing_paragraphs(a: Column, b: Column) -> Column:
    """Digests that only one of two sets of paragraph digests has, recovered from their tables.
    Large sets are dealt into groups with a table each, so time grows with the length of a text."""
    total = F.size(a) + F.size(b)
    return F.flatten(F.zip_with(_groups(a, total), _groups(b, total), _differing))


def likeness(a: Column, b: Column) -> Column:
    """Share of the paragraphs of two sets that both have, from 0 to 1; 1 if both are empty."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(1 - F.size(differing_paragraphs(a, b)) / total)


def fingerprint(digests: Column) -> Column:
    """The smallest table as text: count and digest of every cell in hexadecimal."""
    return F.array_join(F.transform(table(digests, F.lit(PART_CELLS)), lambda c: F.concat(F.hex(c["n"].cast("long")), F.lit(":"), F.hex(c["digest"]))), " ")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and compare it with an edited version and with another document.

    `docs` needs doc_id, text, edited and next_text; null texts are empty. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (0 to 1). Equal texts
    have equal fingerprints, repeated rows give repeated results, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    digests = docs.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        paragraphs(text).alias("own"),
        paragraphs(F.col("edited")).alias("changed"),
        paragraphs(F.col("next_text")).alias("other"),
    )
    return digests.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("other")).alias("near_next"),
    )
