"""Fill-in-the-middle examples: texts cut in three at unit ends, with the middle moved to the end.

A unit is a line by default. Each text is divided into blocks of fixed size. Two Fenwick trees hold how
many units end and how many characters start in each block, so a cut goes down one tree to its block,
looks for the unit's end inside it, and gets its place in characters from the other tree.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_CONTINUED = bytes(range(0x80, 0xC0))  # the bytes of a UTF-8 character after its first


class BlockCounts:
    """Counts per block in a Fenwick tree: entry i sums the lowbit(i) blocks up to block i."""

    def __init__(self, counts: list[int]):
        self.tree = [0, *counts]
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] += self.tree[i]

    def before(self, block: int) -> int:
        """The sum over the blocks before ``block``."""
        total = 0
        while block:
            total += self.tree[block]
            block &= block - 1
        return total

    def holding(self, nth: int) -> tuple[int, int]:
        """The block that holds the ``nth`` thing counted, from 1, and how many come before that block."""
        block, passed = 0, 0
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and passed + self.tree[block + step] < nth:
                block += step
                passed += self.tree[block]
        return block, passed


def characters(data: bytes) -> int:
    return len(data.translate(None, _CONTINUED))


class CutText:
    """A UTF-8 text whose units end with ``end``; what follows the last end is a unit too."""

    def __init__(self, data: bytes, end: bytes = b"\n", block_bytes: int = BLOCK_BYTES):
        self.data, self.end, self.size = data, end, block_bytes
        blocks = [data[i : i + block_bytes] for i in range(0, len(data), block_bytes)]
        ends = [block.count(end) for block in blocks]
        chars = [characters(block) for block in blocks]
        self.closed, self.length = sum(ends), sum(chars)
        self.units = self.closed + (data[-1:] not in (b"", end))
        self.ends, self.chars = BlockCounts(ends), BlockCounts(chars)

    def characters_in(self, units: int) -> int:
        """How many characters the first ``units`` units have."""
        if units == 0:
            return 0
        if units > self.closed:
            return self.length
        block, passed = self.ends.holding(units)
        at = start = block * self.size
        for _ in range(units - passed):
            at = self.data.index(self.end, at) + 1
        return self.chars.before(block) + characters(self.data[start:at])


@F.arrow_udf(StructType().add("n", LongType()).add("first", IntegerType()).add("second", IntegerType()))
def line_cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Lines of each text, and the characters before its two cuts, after ``one`` and ``other`` mod n + 1 lines."""
    found = []
    for text, a, b in zip(texts.cast(pa.large_binary()), one.to_pylist(), other.to_pylist(), strict=True):
        cut = CutText(text.as_py() or b"")
        first, second = sorted((a % (cut.units + 1), b % (cut.units + 1)))
        found.append({"n": cut.units, "first": cut.characters_in(first), "second": cut.characters_in(second)})
    return pa.array(found, pa.struct([("n", pa.int64()), ("first", pa.int32()), ("second", pa.int32())]))


def drawn(doc_id: Column, seed: int) -> Callable[[int], Column]:
    """Numbers from 0 to 2**32 - 1 that depend on the document and ``seed`` alone, by their place from 0 to 7."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return lambda place: F.conv(F.substring(digest, place * 8 + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are cut after two numbers of lines drawn from their doc_id. Of these,
    ``suffix_first_percent`` get the form spm, suffix, prefix, middle; the others psm, with the prefix
    first. A text stays as it is, form plain, if it isn't drawn, is empty or holds one of the signs that
    mark the parts; then its ``prefix_chars`` and ``middle_chars`` are null. Null texts count as empty, and
    rows without a doc_id are cut alike. Repeated rows stay repeated; other columns are kept, but for those
    named like the new ones.
    """
    draw = drawn(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (draw(2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    kept = docs.drop("lines", "form", "prefix_chars", "middle_chars", "output")
    cut = kept.withColumns({"_cuts": line_cuts("text", draw(0), draw(1)), "form": form})
    first, second = F.col("_cuts.first"), F.col("_cuts.second")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.length(text)))
    output = F.when(F.col("form") == "plain", text).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
    return cut.withColumns({
        "lines": F.col("_cuts.n"),
        "prefix_chars": F.when(F.col("form") != "plain", first).cast("bigint"),
        "middle_chars": F.when(F.col("form") != "plain", second - first).cast("bigint"),
        "output": output.otherwise(F.concat(prefix, suffix, middle)),
    }).drop("_cuts")


def restored(output: Column, form: Column) -> Column:
    """The text behind an ``output`` of ``fill_in_middle``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    turned = F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", output).otherwise(turned)
