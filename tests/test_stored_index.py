"""A stored index after inserts, updates and deletes, log folders of a window, and annotations in XML."""

import glob
import os

import pytest

from driftwood.operators.joins import xml_annotations
from driftwood.sources.envelopes import read_log_window
from driftwood.sources.index import create_index, read_index, update_index


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/bucket=*/*.parquet")}


def chunks(spark, rows):
    return spark.createDataFrame([(k, h, [float(len(h))]) for k, h in rows.items()],
                                 "chunk_id string, content_hash string, embedding array<double>")


def test_update_rewrites_only_touched_buckets(spark, scratch):
    path = f"{scratch}/index"
    rows = {f"c{i}": "old" for i in range(40)}
    create_index(chunks(spark, rows), path, buckets=16)
    before = files(path)
    assert len(before) == 16
    wanted = {k: h for k, h in rows.items() if k != "c1"} | {"c2": "changed", "new": "old"}
    assert update_index(spark, path, chunks(spark, wanted)) == {"insert": 1, "update": 1, "delete": 1, "keep": 38}
    assert {r.chunk_id: (r.content_hash, r.embedding) for r in read_index(spark, path).collect()} == {
        k: (h, [float(len(h))]) for k, h in wanted.items()}
    after = files(path)
    assert len(after) == 16 and 13 <= len(before.items() & after.items()) < 16
    # All chunks go, though the new rows are read from the index itself.
    assert update_index(spark, path, read_index(spark, path).limit(0))["delete"] == 40
    assert read_index(spark, path).count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        create_index(chunks(spark, rows), path)


def test_only_folders_of_the_window_are_read(spark, scratch):
    for folder in ("2026/03/01/22", "2026/03/01/23", "2026/03/02/01", "2026/03/02/02"):
        os.makedirs(f"{scratch}/logs/{folder}")
        with open(f"{scratch}/logs/{folder}/a.json", "w") as f:
            f.write(f'{{"id": "{folder}"}}\n')
    got = read_log_window(spark, f"{scratch}/logs", "2026-03-01T23:00:00", "2026-03-02T02:00:00")
    assert sorted(tuple(r) for r in got.collect()) == [(f, f) for f in ("2026/03/01/23", "2026/03/02/01")]
    assert len(got.inputFiles()) == 2


def test_boxes_are_scaled_by_the_image_size(spark):
    xml = """<annotation><filename>a.jpg</filename><size><width>200</width><height>100</height><depth>3</depth></size>
      <object><name>cat</name><pose>Left</pose><bndbox><xmin>20</xmin><ymin>10</ymin><xmax>100</xmax><ymax>50</ymax></bndbox></object>
      <object><name>dog</name><bndbox><xmin>0</xmin><ymin>0</ymin><xmax>200</xmax><ymax>100</ymax></bndbox></object></annotation>"""
    bare = "<annotation><filename>b.jpg</filename><size><width>5</width><height>5</height></size></annotation>"
    got = xml_annotations(spark.createDataFrame([("a.xml", xml), ("b.xml", bare)], "path string, content string")).orderBy("path").collect()
    assert [tuple(b) for b in got[0].boxes] == [("cat", 0.1, 0.1, 0.5, 0.5), ("dog", 0.0, 0.0, 1.0, 1.0)]
    assert (got[0].image, got[0].width, got[1].image, got[1].boxes) == ("a.jpg", 200, "b.jpg", [])
    with pytest.raises(Exception, match="no image size in c.xml"):
        xml_annotations(spark.createDataFrame([("c.xml", "<annotation></annotation>")], "path string, content string")).collect()
