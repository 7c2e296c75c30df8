import random
import re

from dupelink.llm import licenses

MIT = next(iter(licenses.NOTICES))


def slow_phrases(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_equal_a_plain_search(documents):
    rnd = random.Random(9)
    pieces = [*licenses.PHRASES, "Under the MIT-License", "cc by", "nc", "apache license version 3", "Licensed under CC BY-NC-SA 4.0", "été", "x", "\n",
              "under the", "K"]
    texts = [None, "", "cc by nc", "CC_BY.NC" * 2, "a b"] + [" ".join(rnd.choices(pieces, k=12)) for _ in range(200)]
    rows = licenses.license_summary(documents([(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words, found = slow_phrases(texts[r["doc_id"]])
        assert (r["n_words"], r["n_base"]) == (words, len(found))
        assert r["first_word"] == (found[0][0] if found else None)
        assert r["last_word"] == (found[-1][0] if found else None)
        assert r["base_labels"] == ",".join(sorted({label for _, label in found}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(","))


def test_changed_notice_is_found_and_clean_text_is_not(documents):
    words = MIT.split()
    changed = " ".join(["intro"] * 30 + words[:9] + ["really"] + words[9:14] + words[15:] + ["end"] * 5)
    rows = {r["doc_id"]: r for r in licenses.license_summary(documents([
        (1, changed, "s"), (2, " ".join(words[:8]), "s"), (3, "permission is hereby granted", "s"),
        (4, MIT, "s"), (4, MIT, "s"), (None, MIT, "s")])).collect()}
    assert rows[1]["labels"] == "mit" and rows[1]["n_base"] == 0 and 0.7 <= rows[1]["score"] < 1
    assert rows[2]["labels"] == rows[3]["labels"] == ""
    assert rows[4]["score"] == rows[None]["score"] == 1
    assert licenses.license_summary(documents([(1, "a", "s")]).limit(0)).count() == 0


def test_reference_lines_and_changed_words(documents):
    lines = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "This work is licensed under the GMU General Public License.": "gpl",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "lgpl",
        "Released under the GNU Affero General Public Licence": "agpl",
        "Use is governed by a 3-clause BSD license": "bsd",
        "See the Mozilla Public License, v. 2.0": "mpl",
        "This work is licensed under the Creative Commons Attribution": "cc-by",
        "This work is licensed under a Creative Commons Attribute 4.0": "cc-by",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License": "cc-by-sa",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc,cc-by-nc-sa",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation": "lgpl",
        "This work is licensed under a contract with the publisher": "",
        "This work is licensed under the terms of the seller": "",
        "GNU tools for the general public": "",
    }
    rows = licenses.license_summary(documents([(i, f"one two {line} three", "s") for i, line in enumerate(lines)]))
    assert {list(lines)[r["doc_id"]]: r["labels"] for r in rows.collect()} == lines
