from marketlake.llm import licenses as L
from tests.llm.rows import SCHEMA

FILES = [
    (1, "a/LICENSE", "Licensed under the Apache License, Version 2.0."),
    (2, "a/x/one.txt", "no notice\nin here"),
    (3, "a/x/two.txt", "much text " * 20 + "\n  Released under the MIT License.\nmore"),
    (4, "a/x/y/LICENSE", "This work is licensed under the GNU General Public License, version 3"),
    (5, "a/x/y/z/three.txt", ""),
    (6, "b/four.txt", None),
    (7, None, "Licensed under CC BY-NC 4.0."),
    (8, "top.txt", "you need a licence to drive, they said, and so the story went on"),
    (9, "ab/five.txt", "a/ does not cover ab/"),
]


def test_notices_and_inheritance(spark):
    rows = spark.createDataFrame([(*f, "clash") for f in FILES], "doc_id long, path string, text string, license string")
    found = {r.doc_id: (r.license, r.found_by, r.inherited_from) for r in L.scan_licenses(rows).collect()}
    assert found == {
        1: ("Apache-2.0", "notice", None),
        2: ("Apache-2.0", "inherited", "a"),
        3: ("MIT", "notice", None),
        4: ("GPL-3.0", "notice", None),
        5: ("GPL-3.0", "inherited", "a/x/y"),
        6: (None, "none", None),
        7: ("CC-BY-NC-4.0", "notice", None),
        8: (None, "none", None),
        9: (None, "none", None),
    }
    assert L.scan_licenses(rows.union(rows)).count() == 2 * len(FILES)
    assert L.scan_licenses(rows.limit(0)).count() == 0


def test_whole_licence_texts_cover_their_directories(spark):
    texts = dict(L.whole_texts())
    rows = [(i, f"{name}/LICENSE", text.replace("<year>", "2020").replace("<copyright holders>", "A. Writer")) for i, (name, text) in enumerate(texts.items())]
    rows += [(100 + i, f"{name}/src/code.txt", "nothing about terms") for i, name in enumerate(texts)]
    found = {r.path: (r.license, r.found_by) for r in L.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {f"{name}/LICENSE": (name, "notice") for name in texts} | {f"{name}/src/code.txt": (name, "inherited") for name in texts}


def test_notices_wrapped_over_lines(spark):
    # Source files made up for the test.
    gnu = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    code = "\n\n" + "\n".join(f"total_{i} = first_{i} + second_{i}" for i in range(200))
    commented = lambda text: "\n".join(f"# {line}".rstrip() for line in text.split("\n"))
    mit = (L.TEXTS / "MIT.txt").read_text()
    bsd = (L.TEXTS / "BSD-2-Clause.txt").read_text()
    rows = [(2, "a/two.py", commented(gnu.format(2)) + code), (3, "a/three.c", f"/*\n{gnu.format(3)}\n*/{code}"), (4, "a/four.py", commented(mit) + code), (5, "a/five.c", f"/*\n{bsd}\n*/{code}"), (6, "a/six.py", code)]
    found = {r.doc_id: r.license for r in L.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {2: "GPL-2.0", 3: "GPL-3.0", 4: "MIT", 5: "BSD-2-Clause", 6: None}


def test_root_covers_everything(spark):
    rows = spark.createDataFrame([(1, "COPYING", "Released under the MIT License"), (2, "a/b/c", "x")], "doc_id long, path string, text string")
    assert {r.license for r in L.scan_licenses(rows).collect()} == {"MIT"}


def test_schema_of_documents_is_enough(spark):
    assert L.scan_licenses(spark.createDataFrame([], SCHEMA), path_col="source").count() == 0
