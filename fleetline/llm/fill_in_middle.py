"""Cut texts into prefix, middle and suffix and reorder them, so that a model learns to fill in the middle.

Cuts are given as ranks of units: characters, words or whatever a pattern
matches. A skip list over the units turns a rank into a position in the text
without an entry for every unit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Nodes that one node of the lane above spans.
SPAN = 32
#: Of a hundred texts, how many are reordered, and how many of those begin with the suffix.
REORDERED = 90
SUFFIX_FIRST = 20


class Markers(NamedTuple):
    """What begins each part. No marker may hold another or end as one begins."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Units:
    """An indexable skip list over the units of a text.

    The text itself is the lowest lane. Each node of an express lane spans up to
    32 nodes of the lane below and carries two widths, in units and in code points.
    ``unit`` is a pattern; where it doesn't match, a unit is one code point.
    """

    def __init__(self, text: str, unit: str = ".") -> None:
        self.text = text
        self.unit = re.compile(f"(?s:{unit}|.)")
        if self.unit.match(""):
            raise ValueError(f"a unit may not be empty: {unit}")
        ends = [0, *(m.end() for m in re.finditer(f"(?s:{unit}|.){{1,{SPAN}}}", text))]
        lane = [(SPAN, b - a) for a, b in zip(ends, ends[1:])]
        if lane:  # only the last node may span fewer units
            lane[-1] = (sum(1 for _ in self.unit.finditer(text, ends[-2])), lane[-1][1])
        self.lanes = [lane]
        while len(lane) > SPAN:
            parts = [lane[k : k + SPAN] for k in range(0, len(lane), SPAN)]
            lane = [(sum(u for u, _ in part), sum(p for _, p in part)) for part in parts]
            self.lanes.append(lane)
        self.count = sum(u for u, _ in lane)

    def position(self, rank: int) -> int:
        """The code point at which the first ``rank`` units end."""
        units = points = node = 0
        for lane in reversed(self.lanes):
            node *= SPAN
            while node < len(lane) and units + lane[node][0] <= rank:
                units, points, node = units + lane[node][0], points + lane[node][1], node + 1
        for _ in range(rank - units):
            points = self.unit.match(self.text, points).end()
        return points


def reorder(text: str, draws: list[int], unit: str, markers: Markers) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, code points of the prefix, of the middle, output) for one text."""
    units = Units(text, unit)
    cut = sorted(units.position(draw % (units.count + 1)) for draw in draws[:2])
    if not text or any(m in text for m in markers) or draws[2] % 100 >= REORDERED:
        return units.count, "plain", None, None, text
    prefix, middle, suffix = text[: cut[0]], text[cut[0] : cut[1]], text[cut[1] :]
    if draws[3] % 100 < SUFFIX_FIRST:
        form, output = "spm", markers.suffix + suffix + markers.prefix + prefix + markers.middle + middle
    else:
        form, output = "psm", markers.prefix + prefix + markers.suffix + suffix + markers.middle + middle
    return units.count, form, len(prefix), len(middle), output


def fill_in_middle(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, unit: str = ".", markers: Markers = Markers()
) -> DataFrame:
    """(doc_id, units, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``form`` is psm (prefix, suffix, middle), spm (suffix first) or plain: the text
    as it is. Texts that are empty or hold a marker stay plain, and a tenth of the
    others. The seed and the id decide on the form and the two cuts, so a row that
    repeats gives the same again; rows without an id share theirs. A null text is
    empty. Texts of any length are cut as a whole.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(key, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)])
    rows = docs.select(F.col(doc_id).alias("doc_id"), draws.alias("draws"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, numbers = batch["text"].to_pylist(), batch["draws"].to_pylist()
            found = list(zip(*[reorder(t, d, unit, markers) for t, d in zip(texts, numbers)])) or [()] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(column, kind) for column, kind in zip(found, types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], schema.names)

    schema = StructType(
        [
            StructField("doc_id", docs.schema[doc_id].dataType),
            StructField("units", LongType()),
            StructField("form", StringType()),
            StructField("prefix_chars", LongType()),
            StructField("middle_chars", LongType()),
            StructField("output", StringType()),
        ]
    )
    return rows.mapInArrow(cut, schema)


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` gave this output and form."""

    def part(marker: str) -> Column:
        """What stands between a marker and the next one."""
        rest = F.split_part(output, F.lit(marker), F.lit(2))
        for other in markers:
            rest = F.split_part(rest, F.lit(other), F.lit(1)) if other != marker else rest
        return rest

    return F.when(form == "plain", output).otherwise(F.concat(*[part(m) for m in (markers.prefix, markers.middle, markers.suffix)]))
