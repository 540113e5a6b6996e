"""Phone sensor-service text dumps turned into nine nullable readings.

A dump is multi-line text. Lines are split at line feeds and trimmed of ASCII
spaces, tabs and carriage returns. A header is a line ending in ``Sensor:``.
After a known header the next four lines are read, stopping early at any
header. A line ``label: value`` whose label matches the section's labels sets
that field to the line's last space-separated token read as a finite decimal
number (null otherwise). The last occurrence of a field wins, even when null.
Everything is built from Spark's array functions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetline.schemas import PHONE_FIELDS

# Known sections: header line, then (label in the dump, output field) pairs.
SENSOR_SECTIONS = (
    ("Accelerometer Sensor:", (("x", "x"), ("y", "y"), ("z", "z"))),
    ("Gyroscope Sensor:", (("x", "gyro_x"), ("y", "gyro_y"), ("z", "gyro_z"))),
    ("Orientation Sensor:", (("azimuth", "azimuth"), ("pitch", "pitch"), ("roll", "roll"))),
)
SECTION_LINES = 4  # lines read after a header
HEADER_SUFFIX = "Sensor:"
LINE_TRIM = " \t\r"  # characters trimmed from both ends of a line and a label
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_number(token) -> Column:
    """A decimal number token (exponent allowed) as a double; null unless finite."""
    t = _col(token)
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def dump_lines(text) -> Column:
    """The dump's lines, each trimmed of ASCII blanks; empty for null text."""
    raw = F.split(F.coalesce(_col(text), F.lit("")), "\n")
    return F.transform(raw, lambda line: F.btrim(line, F.lit(LINE_TRIM)))


def header_positions(lines) -> Column:
    """0-based positions of the header lines (lines ending in ``Sensor:``)."""
    return F.filter(
        F.transform(_col(lines), lambda line, i: F.when(line.endswith(HEADER_SUFFIX), i)),
        lambda i: i.isNotNull(),
    )


def labelled_lines(lines, headers) -> Column:
    """Per line: the header of the section it belongs to, its label and its value.

    ``section`` is null unless the line is one of the first four after a header
    with no other header between. ``headers`` is ``header_positions(lines)``.
    """
    ls, hs = _col(lines), _col(headers)

    def describe(line, i):
        h = F.array_max(F.filter(hs, lambda j: j <= i))
        in_section = h.isNotNull() & (h < i) & (i - h <= F.lit(SECTION_LINES))
        has_label = F.instr(line, ":") > 0
        return F.struct(
            F.when(in_section, F.element_at(ls, h + 1)).alias("section"),
            F.when(has_label, F.btrim(F.substring_index(line, ":", 1), F.lit(LINE_TRIM))).alias("label"),
            finite_number(F.element_at(F.split(line, " "), -1)).alias("value"),
        )

    return F.transform(ls, describe)


def _matches(header: str, label: str):
    def match(p):
        return (p["section"] == F.lit(header)) & (p["label"] == F.lit(label))

    return match


def readings_from_lines(parsed) -> Column:
    """Struct of the nine readings from ``labelled_lines`` output: the last occurrence wins."""
    fields = {}
    for header, pairs in SENSOR_SECTIONS:
        for label, name in pairs:
            hits = F.filter(_col(parsed), _matches(header, label))
            fields[name] = F.try_element_at(hits, F.lit(-1))["value"]
    return F.struct(*[fields[n].alias(n) for n in PHONE_FIELDS])
