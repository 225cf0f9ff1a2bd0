"""Licence texts: spellings, places and odd rows."""

from cairn.llm import licenses

SCHEMA = "doc_id bigint, text string, digest string, license_id int"


def test_licence_texts_in_any_rendering(spark):
    loud = "Copyright (c) 2019 Someone Made Up\n" + licenses.MIT.upper().replace("\n", "  \n").replace("LICENSE", "LICENCE").replace(",", " ,")
    texts = [
        licenses.MIT, loud, "© 1999 Y\n\n" + licenses.ISC, "A line.\nreleased under the mit licence\nlicensed under the apache license version 2.0!",
        licenses.MIT + " with a change", None, "", "\n\n", "MIT License", "plain words " * 40_000, "© 2020 X\nLicensed under CC BY 4.0.",
    ]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1)], SCHEMA)
    found = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.scan_licenses(rows, licenses.known_licenses(spark)).collect()}
    whole = (["MIT"], "MIT")
    assert found == {
        0: whole, 1: whole, 2: (["ISC"], "ISC"), 3: (["Apache-2.0", "MIT"], None), 10: (["CC-BY-4.0"], "CC-BY-4.0"), None: whole,
        **{i: ([], None) for i in (4, 5, 6, 7, 8, 9)},
    }
    none = licenses.known_licenses(spark).limit(0)
    assert licenses.scan_licenses(rows, none).where("size(licenses) > 0").count() == 0
    assert licenses.scan_licenses(rows.limit(0), licenses.known_licenses(spark)).count() == 0


def test_long_texts_inside_documents(spark):
    clause = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted if Someone Made Up agrees, "
    own = {"Own-1.0": [clause + "and if this licence and\nthe name of the copyright\nowner stay with all copies of the work."]}
    readme = "# A made-up tool\n\nRun it.\n\n## License\n\n"
    texts = [
        readme + licenses.MIT, readme + licenses.MIT.removeprefix("MIT License") + "\n\nThanks!", readme + licenses.MIT + " with a change",
        readme + own["Own-1.0"][0].replace("\n", " ").replace("owner stay", "\nholder\nstay"),
    ]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    known = licenses.known_licenses(spark)
    found = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.scan_licenses(rows, known.union(licenses.known_licenses(spark, own))).collect()}
    assert found == {0: (["MIT"], None), 1: (["MIT"], None), 2: ([], None), 3: (["Own-1.0"], None)}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"} <= {r.license_id for r in known.where("length > 1000").collect()}


def test_short_texts_and_many_notices(spark):
    own = licenses.known_licenses(spark, {"PD": ["Public domain."], "X": ["No rights kept, none at all."], "none": ["--"]})
    texts = ["public  DOMAIN", "A\n(public domain)\nB", "in the public domain", "public domain works", "x\nno rights kept:\nnone at all\n" * 3000]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.licenses, r.whole_text) for r in licenses.scan_licenses(rows, own).collect()}
    assert found == {0: (["PD"], "PD"), 1: (["PD"], None), 2: ([], None), 3: ([], None), 4: (["X"], None)}


def test_documents_with_notices(spark, sf001):
    found = licenses.document_licenses(spark, sf001)
    texts = spark.read.parquet(f"{sf001}/documents.parquet")
    expected = texts.where("text rlike '(?m)^Released under the MIT License[.]$'").count()
    assert found.where("array_contains(licenses, 'MIT')").count() == expected > 0 and found.count() == texts.count()
