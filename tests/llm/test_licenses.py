"""License scans against a plain scan of every block with every notice. All texts are made up for the tests."""

import math
import re

from barsmith.llm.licenses import BLOCK_END, CONTAINMENT, NOTICES, PHRASES, TELLING, document_licenses, license_scan

ODD = [(1, None), (2, ""), (3, "The MIT License and the mit   license."), (4, "mit-license apache;license general public"),
       (5, "word " * 40_000 + "GNU General Public License"), (6, "Licensed under CC BY-NC 4.0.\nAll Rights Reserved"), (6, "üMIT License"),
       (7, "Redistribution and use in source and binary form, with or without changes, are permitted provided that the following conditions are met"),
       (None, "license")]


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_scan(text):
    mine = words(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(mine)) if mine[i:i + len(phrase.split())] == phrase.split()]
    shares = {}
    for block in re.split(BLOCK_END, text or ""):
        for label, notice in NOTICES:
            want = set(words(notice))
            common = len(want & set(words(block)))
            if common >= math.ceil(CONTAINMENT * len(want) - 1e-9) and re.search(TELLING.get(label, ""), block, re.I):
                shares[label] = max(shares.get(label, 0), common / len(want))
    at = [i for i, _ in places]
    base = {label for _, label in places}
    return (len(mine), len(places), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | set(shares))), 1.0 if places else max(shares.values(), default=0.0))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "w") for i, t in ODD], "doc_id long, text string, words string")
    got = sorted(map(tuple, license_scan(docs).collect()), key=str)
    assert got == sorted([(i, *plain_scan(t)) for i, t in ODD], key=str)
    assert license_scan(docs.limit(0)).count() == 0


def test_notices_wrapped_over_lines(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are\nmet:",
        "": "All kinds of boats\n\nrights of way\r\n \r\nreserved seats"}
    rows = [(label, text.replace("\n", end + start)) for label, text in notices.items()
            for end, start in (("\n", ""), ("\r\n", ""), ("\r", ""), ("\n", " # " if label else ""))]
    got = license_scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(got) == len(rows) and all(r.labels == r.doc_id for r in got)


def test_similar_notices_are_told_apart(spark):
    """The wanted labels are written out, so a wrong notice or rule can't agree with itself."""
    wanted = {"Licensed under the GNU General Public License, version 2.0": "gpl", "Licensed under the MIT License, Version 2.0": "mit",
              "Licensed under the Mozilla Public License, Version 2.0": "", "Licensed under the Eclipse Public License, Version 2.0": "",
              "Licensed under the Apache License, Version 2.0": "apache", "CC BY-NC-SA 4.0": "cc-by-nc-sa", "CC BY-NC 4.0": "cc-by-nc", "CC BY-SA 4.0": "cc-by-sa",
              "All users have reserved rights of way": "", "All rights reserved": "all-rights-reserved"}
    got = {r.text: r.labels for r in license_scan(spark.createDataFrame([(t,) for t in wanted], "text string"), "text").collect()}
    assert got == wanted


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r[1:]) for r in document_licenses(spark, f"{data_root}/sf0.01").collect()}
    assert got == {d.doc_id: plain_scan(d.text) for d in docs}
    assert any(r[4] != r[5] for r in got.values())
