"""Builders for small plant datasets. All rows and files, including corrupt ones, are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tagstream.operators.joins import BROADCAST_BYTES_SETTING
from tagstream.operators.skew import GROUP_ROWS_SETTING
from tagstream.schemas import ARCHIVE_SCHEMA, DATA_COLUMNS, PARTITION_COLUMNS
from tagstream.sources.landing import WHOLE_FILE_BYTES_SETTING

# Force the large-scale code paths on small data: disable broadcasts and split keys and files.
LOW_THRESHOLD_SETTINGS = {
    BROADCAST_BYTES_SETTING: 0,
    GROUP_ROWS_SETTING: 150,
    WHOLE_FILE_BYTES_SETTING: 2000,
}

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_COLUMNS = {
    "tag_archive": (
        dict.fromkeys(DATA_COLUMNS, _TEXT)
        | dict.fromkeys(PARTITION_COLUMNS, pa.int32())
    ),
    "tag_files": {"file_name": _TEXT, "arrived_at": _TIME, "content": _TEXT},
    "tag_mapping": {"tagid": _TEXT, "tagname": _TEXT},
    "tag_description": {"tagname": _TEXT, "windowsec": pa.int32()},
    "mapping_edits": {
        "edit_id": pa.int64(),
        "tagid": _TEXT,
        "tagname": _TEXT,
        "edited_at": _TIME,
    },
    "model_tags": {"model_id": pa.int64(), "slot": pa.int32(), "tagname": _TEXT},
    "lab_samples": {
        "sample_id": pa.int64(),
        "model_id": pa.int64(),
        "sampled_at": _TIME,
        "assay": pa.float64(),
    },
}

NOON = datetime(2024, 12, 31, 12)


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def format_device_time(device_time: datetime | str | None) -> str | None:
    return (
        f"{device_time:%m/%d/%Y %H:%M:%S}"
        if isinstance(device_time, datetime)
        else device_time
    )


def row(
    tag, device_time, value, processed_at: datetime = NOON, confidence="100", tagno="1"
) -> tuple:
    """Build an archive row. ``device_time`` may be a datetime or an arbitrary raw string."""
    value_text = None if value is None else str(value)
    processed_timestamp = processed_at.isoformat(" ", "milliseconds")
    return (
        tagno,
        tag,
        format_device_time(device_time),
        value_text,
        confidence,
        processed_timestamp,
        *processed_at.timetuple()[:4],
    )


def create_archive_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(
        _build_arrow_table("tag_archive", rows), ARCHIVE_SCHEMA
    )


def element(tagno: str | None, *readings: tuple) -> str:
    """Build a ``<tag>`` XML element from ``(device_time, value[, confidence])`` readings."""

    def build_tagdata(device_time, *values) -> str:
        timestamp_attr = (
            ""
            if device_time is None
            else f' timestamp="{format_device_time(device_time)}"'
        )
        children = [
            f"<{name}>{escape(str(value))}</{name}>"
            for name, value in zip(("value", "confidence"), values)
            if value is not None
        ]
        return f"<tagdata{timestamp_attr}>{''.join(children)}</tagdata>"

    tagno_attr = "" if tagno is None else f' tagno="{tagno}"'
    return (
        f"<tag{tagno_attr}>"
        + "\r\n".join(build_tagdata(*reading) for reading in readings)
        + "</tag>"
    )


def build_xml_document(*elements: str) -> str:
    return "<tags>\n" + "\n".join(elements) + "\n</tags>\n"


def _build_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = _COLUMNS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, values)) for values in rows], pa.schema(columns)
    )


def write_plant(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every plant table as Parquet. Omitted tables are written empty."""
    for name in _COLUMNS:
        pq.write_table(
            _build_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


_HOT_TAG = "U1.AI101.PV"
_REQUESTED_TAGS = [_HOT_TAG, "U1.AI102.PV", "U1.AI103.PV", "U1.AI127.PV"]
_TAGS = [*_REQUESTED_TAGS, "u1.ai101.pv", "Zähler ", "", "frozen", None]
_LAGS = [0, 7, 20, 45, 60, 61, 300, 301, 600, 900, 14400, 14401, -90, -14400, -30000]
_EDGE_CASE_VALUES = [
    *(
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "1d",
        "0x1p3",
        "\t7",
        "7\n",
        "٣",
        "A&B <off>",
    ),
    'fault, "stale"\r\n\\',
    *("-0.0", "0", " 7 ", "+1.25E+01", "12.50", "5.", ".5", "-9999", "3.4e38"),
]
_EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "n/a",
        "2024-12-31T12:00:00",
        "31/12/2024 12:00:00",
        "2/30/2024 1:00:00",
    ),
    *(
        "12/31/2024 24:00:00",
        " 12/31/2024 12:00:00",
        "12/31/24 12:00:00",
        "12/31/2024 12:00:60",
    ),
    *(
        "1/1/1970 0:00:07",
        "12/31/1969 23:59:30",
        "1/2/0001 0:00:00",
        "12/30/9999 23:59:59",
    ),
]


def _generate_edge_case_reading(
    rng: random.Random, tag: str | None, now: datetime
) -> tuple:
    lag = rng.choice(_LAGS)
    device_time = now.replace(microsecond=0) - timedelta(seconds=lag)
    unpadded_time = f"{device_time.month}/{device_time.day}/{device_time.year} {device_time.hour}:{device_time.minute}:{device_time.second}"
    normal_value = (
        "12.5" if tag == "frozen" else f"{20 + now.hour / 10 + rng.gauss(0, 0.2):.2f}"
    )
    return (
        rng.choices(
            [device_time, unpadded_time, rng.choice(_EDGE_CASE_TIMESTAMPS)], [85, 8, 7]
        )[0],
        rng.choices([normal_value, rng.choice(_EDGE_CASE_VALUES)], [92, 8])[0],
        rng.choices(["100", "50", "0", "-1", "101", "high", "", None], [30, *[1] * 7])[
            0
        ],
    )


def _generate_edge_case_archive(rng: random.Random) -> list[tuple]:
    """Generate irregular batches with two missing hours, a hot tag and a heavily duplicated reading."""
    hours = [
        NOON + timedelta(hours=hour) for hour in range(-8, 16) if hour not in (-3, 2)
    ]
    offsets = [
        0,
        0.5,
        0.75,
        62.003,
        120,
        301.2,
        600,
        1800,
        1859.999,
        2400.04,
        3540,
        3599.999,
    ]
    batch_times = [
        hour + timedelta(seconds=offset)
        for hour in hours
        for offset in sorted(rng.sample(offsets, 6))
    ]
    rows = []
    for index, batch_time in enumerate(batch_times):
        rows += [row("U1.AI103.PV", NOON, 3, batch_time, None, "2")] * rng.choice(
            [0, 0, 9]
        )
        for tag in rng.choices(_TAGS, [5, *[1] * 8], k=14):
            device_time, value, confidence = _generate_edge_case_reading(
                rng, tag, batch_time
            )
            redelivery_times = rng.choices(
                batch_times[index : index + 40], k=rng.choice([0, 0, 0, 0, 2])
            )
            for processed_at in (batch_time, *redelivery_times):
                tagno = str(_TAGS.index(tag) + rng.choice([0, 0, 0, 20]))
                rows.append(
                    row(tag, device_time, value, processed_at, confidence, tagno)
                )
    reformatted_rows = [
        (*record[:5], record[5].rstrip("0").rstrip("."), *record[6:])
        for record in rows[::2]
    ]
    return rows[1::2] + reformatted_rows


def _generate_edge_case_files(rng: random.Random) -> list[tuple]:
    start = datetime(2025, 1, 1, 3)
    offsets = [-1800, -40.000001, -40, 0, 0.000001, 59, 60, 250]
    offsets += [3599, 3600, 7000, 11000, 11030, 14500]
    files = []
    for index, offset in enumerate(offsets * 2):
        arrived_at = start + timedelta(seconds=offset)
        tag_ids = rng.choices(
            ["0", "0", "0", "1", "2", "3", "5", "8", "20", "99", None], k=12
        )
        elements = [
            element(
                tagno,
                *(
                    _generate_edge_case_reading(rng, None, arrived_at)
                    for _ in range(rng.randrange(4))
                ),
            )
            for tagno in tag_ids
        ]
        files.append((f"gw{index}.xml", arrived_at, build_xml_document(*elements)))
    valid_xml = files[3][2]
    malformed_element = (
        '<tag tagno="1"><tagdata><value>1</value><note>in & out</note></tagdata></tag>'
    )
    partly_malformed_xml = build_xml_document(
        malformed_element, "<tag/>", element("1", (start, 4))
    )
    return files + [
        ("_again 100%+ü.gz", start + minutes(7), valid_xml),
        (".cut [off]:1", start + minutes(8), valid_xml[:-40]),
        ("damaged.xml", start + minutes(9), "\ufeff" + partly_malformed_xml),
        (
            "unmapped.xml",
            start + minutes(130),
            build_xml_document(element("99", (start, 1))),
        ),
        ("old empty", start - minutes(5), ""),
        ("last empty", start + minutes(250), ""),
        ("blank", start + minutes(20), " \r\n\r"),
        ("error.txt", start + minutes(21), "export failed: code 510"),
    ]


def write_edge_case_plant(output_dir: Path, seed: int) -> str:
    """Write a plant dataset with nulls, duplicates, ties, skew and boundary values in every table."""
    rng = random.Random(seed)
    mapping = [(str(tag_id), tag) for tag_id, tag in enumerate(_TAGS)]
    mapping += [("0", _HOT_TAG), ("20", _HOT_TAG), ("3", "U1.AI102.PV")]
    mapping += [(None, _HOT_TAG), (None, None), ("8", None)]
    mapping += [("21", "a.b"), ("21", "A_B"), ("22", "a_b"), ("23", "never reports")]
    mapping += [
        (f"c{index + step}", f"chain{index}") for index in range(200) for step in (0, 1)
    ]
    windows_by_tag = {
        _HOT_TAG: [5, 5],
        "U1.AI102.PV": [1, None, 0],
        "U1.AI103.PV": [240],
        "U1.AI127.PV": [10, 240, 60],
        "u1.ai101.pv": [2**31 - 1, -1],
        "": [10],
        "frozen": [1, 5],
        "unmapped": [5],
        None: [5],
    }
    tags_by_model = {
        1: _TAGS[:8],
        2: [_HOT_TAG, "frozen", _HOT_TAG, "never reports", ""],
        3: ["never reports"],
    }
    start = datetime(2025, 1, 1, 3)
    edit_offsets = (-9000, 0, 0, 1, 30, 60, 5000, 90000)
    edit_times = [start + timedelta(seconds=offset) for offset in edit_offsets]
    edge_case_assays = [None, float("nan"), float("inf"), 1e6]
    return write_plant(
        output_dir,
        tag_archive=_generate_edge_case_archive(rng),
        tag_files=_generate_edge_case_files(rng),
        tag_mapping=mapping,
        tag_description=[
            (tag, window) for tag in windows_by_tag for window in windows_by_tag[tag]
        ],
        mapping_edits=[
            (
                edit_id,
                *map(rng.choice, (["0", "3", "99", "new"], _TAGS[5:], edit_times)),
            )
            for edit_id in range(20)
        ],
        model_tags=[
            (model_id, 7 - 3 * position, tag)
            for model_id in tags_by_model
            for position, tag in enumerate(tags_by_model[model_id])
        ],
        lab_samples=[
            (
                sample_id,
                rng.choice([1, 1, 1, 2, 3, 4, None]),
                NOON
                + minutes(5 * rng.randrange(-110, 210))
                + timedelta(seconds=rng.choice([0, 0.5])),
                rng.choices([rng.gauss(50, 5), rng.choice(edge_case_assays)], [9, 1])[
                    0
                ],
            )
            for sample_id in range(500)
        ],
    )
