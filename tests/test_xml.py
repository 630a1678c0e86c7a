"""Compare the XML readers with ElementTree. The edge-case and malformed XML is synthetic."""

import bz2
import gzip
import random
import re
from contextlib import suppress
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import size, spark_partition_id

from tagstream.operators.file_checks import audit_files, matching_lines
from tagstream.session import settings
from tagstream.sources.concat import upload_concatenated
from tagstream.sources.landing import (
    WHOLE_FILE_BYTES_SETTING,
    write_landing_files,
    read_fragments,
)
from tagstream.sources.storage import Folder
from tagstream.sources.tag_xml import (
    split_into_fragments,
    parse_file_readings,
    flatten,
    scan_fragments,
    sound_elements,
    write_export,
)
from tests.compare import assert_same_rows, collect_rows
from tests.plant import NOON, build_xml_document, element

FILES_SCHEMA = "file_name string, arrived_at timestamp, content string"
XML_FRAGMENTS = [
    element("1", (NOON, 1.5, 100), ("n/a", "  故障 ", None)),
    element(None, (None, None, None)),
    element("2"),
    "<tag\ttagno='3' note='a > b/>'/>",
    "<tag\r\n tagno=' 4&amp;'>\r\n"
    + "<tagdata timestamp=''><value/><confidence> </confidence></tagdata></tag>",
    "<tag><!-- <tag old='1'> --><tagdata><value>a<!-- b -->c&#10;\r\nd</value></tagdata></tag>",
    "<tag><tagdata><value unit='kPa'><![CDATA[<tag > & ]]>&lt;</value>"
    + "<note>x</note></tagdata></tag>",
    "<tag><group><tagdata><value>not a child</value></tagdata></group><tagdata/></tag>",
    "<tag tagno='5'><tag tagno='inner'/><tagdata><value>null</value></tagdata></tag>",
    "<tag tagno='unclosed'><tagdata><value>1</value></tagdata>",
    "<tag tagno='6'><tagdata><value>1 & 2</value></tagdata></tag>",
    "<tag tagno='7'><tagdata><value>1</value></tagdata><note></tag>",
    "<tag tagno=8/>",
    "<tag tagno='9' tagno='9'/>",
    "<tag tagno='10'><tagdata><value>&nbsp;\x01</value></tagdata></tag>",
    "<tag tagno='cut",
    "<Tag tagno='11'/><tagged/>stray & text</tag>",
    "<tag tagno='12'><?was <tag tagno='0'>?><!-- <tag/> --><tag tagno='13'/><tagdata/></tag>",
    "<tag tagno='cut in a comment'><!-- lost",
]


def reference_parse_xml(content: str) -> list[tuple]:
    elements, resume_offset = [], 0
    for start_match in re.finditer(r"<tag[ \t\r\n/>]", content):
        remaining = (
            content[start_match.start() :]
            if start_match.start() >= resume_offset
            else ""
        )
        element_match = re.match(
            r"""<tag(?:[^>"']|"[^"]*"|'[^']*')*?/>|.*?</tag>""", remaining, re.DOTALL
        )
        with suppress(ElementTree.ParseError):
            for tag in ElementTree.fromstring(
                element_match.group() if element_match else ""
            ).iter("tag"):
                tagdata = [
                    (
                        child.get("timestamp"),
                        child.findtext("value"),
                        child.findtext("confidence"),
                    )
                    for child in tag.findall("tagdata")
                ]
                elements.append((tag.get("tagno"), tagdata))
            resume_offset = start_match.start() + element_match.end()
    return elements


def expected_elements(contents: dict[str, str]) -> list[tuple]:
    return [
        (name, *parsed)
        for name, text in contents.items()
        for parsed in reference_parse_xml(text)
    ]


def create_files_df(spark, contents: dict[str, str]):
    return spark.createDataFrame(
        [(name, NOON, text) for name, text in contents.items()], FILES_SCHEMA
    )


def test_skips_only_malformed_elements(spark):
    rng = random.Random(0)
    contents = {
        f"mix{n}": build_xml_document(*rng.choices(XML_FRAGMENTS, k=12))
        for n in range(100)
    }
    document = "\ufeff" + build_xml_document(*XML_FRAGMENTS[:7])
    contents |= {
        f"cut{length}": document[:length] for length in range(len(document) + 1)
    }
    elements_df = sound_elements(split_into_fragments(create_files_df(spark, contents)))
    assert_same_rows(
        elements_df.select("file_name", "tagno", "tagdata"), expected_elements(contents)
    )


def test_tag_inside_comment_is_not_parsed_as_element(spark):
    content = '<tag tagno="1"><!-- was <tag tagno="2"> --><tagdata><value>7</value></tagdata></tag>'
    files_df = create_files_df(spark, {"f": content})
    assert_same_rows(
        parse_file_readings(files_df).select("tagno", "value"), [("1", "7")]
    )
    assert_same_rows(
        audit_files(files_df).select("tag_starts", "sound_elements"), [(2, 1)]
    )


def test_multi_split_scan_drops_only_final_unclosed_element(spark, tmp_path):
    xml_bytes = ("<tag><tagdata/></tag>" * 50).removesuffix("</tag>").encode()
    (tmp_path / "plain").write_bytes(xml_bytes)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(xml_bytes))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50}):
        for name in ("plain", "packed.gz"):
            elements_df = sound_elements(scan_fragments(spark, str(tmp_path / name)))
            partition_ids = collect_rows(elements_df.select(spark_partition_id()))
            assert len(partition_ids) == 49
            assert len(set(partition_ids)) > 1


def test_large_element_is_not_truncated(spark):
    content = build_xml_document(
        element("1", *[(NOON, value, 100) for value in range(30_000)])
    )
    elements_df = sound_elements(
        split_into_fragments(create_files_df(spark, {"long": content}))
    )
    assert collect_rows(elements_df.select(size("tagdata"))) == [(30_000,)]


@pytest.mark.parametrize("whole_file_bytes", [0, 400, 10**6])
def test_landing_file_names_are_preserved_across_read_modes(
    spark, tmp_path, whole_file_bytes
):
    names = [
        "plain.xml",
        "_under score+%41.xml",
        ".dot",
        "a:b*[c].gz",
        "ü/é",
        "x._COPYING_",
    ]
    contents = {
        name: build_xml_document(*XML_FRAGMENTS[: 1 + 3 * i])
        for i, name in enumerate(names)
    }
    landing_dir = str(tmp_path / "landing folder")
    write_landing_files(create_files_df(spark, contents), landing_dir)
    contents["not stamped [*] {a,b}.xml"] = contents["ü/é"]
    Path(landing_dir, "not stamped [*] {a,b}.xml").write_bytes(contents["ü/é"].encode())
    contents["packed.xml.gz"] = contents["ü/é"]
    Path(landing_dir, "packed.xml.gz").write_bytes(
        gzip.compress(contents["ü/é"].encode())
    )

    overrides = {
        "spark.sql.files.maxPartitionBytes": 333,
        WHOLE_FILE_BYTES_SETTING: whole_file_bytes,
    }
    with settings(spark, overrides):
        elements_df = sound_elements(read_fragments(spark, landing_dir))
        actual_df = elements_df.select("file_name", "tagno", "tagdata")
        assert_same_rows(actual_df, expected_elements(contents))


@pytest.mark.parametrize("split_bytes", [7, 50, 1000])
def test_export_round_trips_regardless_of_split_size(spark, tmp_path, split_bytes):
    content = build_xml_document(*XML_FRAGMENTS)
    elements_df = sound_elements(
        split_into_fragments(create_files_df(spark, {"a": content, "b": content}))
    )
    path = write_export(elements_df, str(tmp_path), "all.xml")

    assert [entry.name for entry in tmp_path.iterdir()] == ["all.xml"]
    exported_xml = Path(tmp_path, "all.xml").read_bytes().decode()
    assert ElementTree.fromstring(exported_xml).tag == "tags"
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        reloaded_df = flatten(sound_elements(scan_fragments(spark, path))).drop(
            "source"
        )
        actual_rows = collect_rows(reloaded_df.withColumn("task", spark_partition_id()))
    assert len({partition_id for *_, partition_id in actual_rows}) > 1
    readings = [
        (tagno, *reading)
        for tagno, tagdata in reference_parse_xml(content)
        for reading in tagdata
    ]
    assert_same_rows([row[:-1] for row in actual_rows], readings * 2)


def test_concatenates_parts_on_storage_without_random_writes(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for name, text in {"a": "<tags>", "b": "", "c": "é</tags>"}.items():
        folder.write_text(name, text)
    upload_concatenated(spark, folder, ["a", "b", "c"], "whole")
    assert folder.read_text("whole") == "<tags>é</tags>"


def test_audit_reports_counts_and_status_per_file(spark):
    contents = {
        "empty": "",
        "blank": " \r\n\n\t",
        "text": "failed\rretry",
        "good": "<tags>\r\n" + element("1", (NOON, 1)) + "<tag/><tag/></tags>\n",
        "cut": element("1", (NOON, 1)) + "\n<tag tagno=",
    }
    assert_same_rows(
        audit_files(create_files_df(spark, contents)).drop("size_bytes"),
        [
            ("empty", 0, 0, 0, 0, "empty"),
            ("blank", 3, 0, 0, 0, "empty"),
            ("text", 2, 0, 0, 0, "no_tags"),
            ("good", 2, 3, 3, 1, "ok"),
            ("cut", 2, 2, 1, 1, "damaged"),
        ],
    )


def test_line_matches_once_per_distinct_search_term(spark):
    matches_df = matching_lines(
        create_files_df(spark, {"f": "a.b\r\n\rA ab\naab"}), ["a", "a", "a.b"]
    )
    assert_same_rows(
        matches_df.drop("file_name"),
        [("a", 1, "a.b"), ("a.b", 1, "a.b"), ("a", 3, "A ab"), ("a", 4, "aab")],
    )
