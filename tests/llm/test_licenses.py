"""Tests for licence detection, similarity scores and inheritance. The files and copyright holders are fictitious."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmill.llm.corpus import read_documents
from salesmill.llm.license_templates import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from salesmill.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_edge_case_corpus,
    generate_text,
    read_texts,
)

COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Widgets. All rights reserved."


def make_files_df(spark, texts: dict[str | None, str]):
    rows = [(doc_id, path, text) for doc_id, (path, text) in enumerate(texts.items())]
    return spark.createDataFrame(rows, "doc_id bigint, path string, text string")


def make_license_header(license_name: str, prefix: str = "") -> str:
    return textwrap.indent(
        f"{COPYRIGHT_NOTICE}\n{textwrap.fill(' '.join(LICENSE_TEXTS[license_name].split()))}\n",
        prefix,
    )


def test_file_uses_own_license_or_inherits_from_nearest_directory(spark):
    code = generate_text(1, 50)
    cases = {
        "app/LICENSE": (
            make_license_header("MIT"),
            "MIT",
            "license_file",
            "app/LICENSE",
        ),
        "app/main.py": (code, "MIT", "inherited", "app/LICENSE"),
        "/app//./a/b/c/deep.py": (code, "MIT", "inherited", "app/LICENSE"),
        "app/license_tools.py": (code, "MIT", "inherited", "app/LICENSE"),
        "app/own.c": (
            make_license_header("Apache-2.0", " * ") + code,
            "Apache-2.0",
            "header",
            "app/own.c",
        ),
        "app/two.go": (
            make_license_header("BSD-2-Clause", "// ") + code,
            "BSD-2-Clause",
            "header",
            "app/two.go",
        ),
        "app/tag.rs": (
            f"// SPDX-License-Identifier: MPL-2.0\n{code}",
            "MPL-2.0",
            "header",
            "app/tag.rs",
        ),
        "app/end.md": (
            f"{code}\n" * 500 + "Licensed under CC BY-SA 4.0.",
            "CC-BY-SA-4.0",
            "header",
            "app/end.md",
        ),
        "app/lib/COPYING.txt": (
            make_license_header("GPL-2.0"),
            "GPL-2.0",
            "license_file",
            "app/lib/COPYING.txt",
        ),
        "app/lib/x/y.py": (code, "GPL-2.0", "inherited", "app/lib/COPYING.txt"),
        "app/vendor/LICENSE": (
            "Ask us first.",
            UNRECOGNISED,
            "license_file",
            "app/vendor/LICENSE",
        ),
        "app/vendor/z.py": (code, UNRECOGNISED, "inherited", "app/vendor/LICENSE"),
        "both/LICENSE-A": (
            LICENSE_TEXTS["MIT"],
            "MIT",
            "license_file",
            "both/LICENSE-A",
        ),
        "both/LICENSE-B": (
            LICENSE_TEXTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "license_file",
            "both/LICENSE-B",
        ),
        "both/tied.py": (code, "BSD-3-Clause", "inherited", "both/LICENSE-B"),
        "application/other.py": (
            "A driving license is needed under the law.",
            None,
            None,
            None,
        ),
        None: (code, None, None, None),
    }
    rows = scan_licenses(
        make_files_df(spark, {path: case[0] for path, case in cases.items()})
    ).collect()
    actual = {row.path: (row.license, row.evidence, row.source_path) for row in rows}
    assert actual == {path: case[1:] for path, case in cases.items()}


def test_detects_wrapped_multi_paragraph_notice_in_any_comment_style(spark):
    comment_styles, code, texts = (
        ["{}\n\n", '"""{}"""\n', "<!--\n{}\n-->\n", "/*\n{}\n*/\n"],
        generate_text(1, 600),
        {},
    )
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"):
        paragraphs = re.split(r"(?<=[.:]) ", " ".join(LICENSE_TEXTS[name].split()))
        notice = "\n\n".join([COPYRIGHT_NOTICE, *map(textwrap.fill, paragraphs)])
        texts |= {
            f"{name}/{i}": style.format(notice) + code
            for i, style in enumerate(comment_styles)
        }
    actual = {
        row.path: (row.license, row.evidence)
        for row in scan_licenses(make_files_df(spark, texts)).collect()
    }
    assert actual == {path: (path.split("/")[0], "header") for path in texts}


def test_similarity_is_tf_idf_cosine(spark):
    template = "free to use and free to share"
    texts = {
        "a": "free to use",
        "b": "use and share it",
        "c": "to be and to do",
        "d": "free free share",
        "e": "to it",
    }
    doc_freq = Counter(word for text in texts.values() for word in set(text.split()))

    def compute_tf_idf(text: str) -> dict[str, float]:
        counts = Counter(text.split())
        weights = {
            word: (1 + math.log(n)) * (1 + math.log(6 / (1 + doc_freq[word])))
            for word, n in counts.items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    for row in scan_licenses(
        make_files_df(spark, texts), [("Free", template)], min_similarity=0.5
    ).collect():
        cosine = sum(
            weight * compute_tf_idf(template).get(word, 0)
            for word, weight in compute_tf_idf(texts[row.path]).items()
        )
        assert row.similarity == (
            pytest.approx(cosine, abs=1e-6) if cosine >= 0.5 else None
        )


def test_edge_case_rows_inherit_root_license(spark):
    path = F.expr(
        "CASE doc_id WHEN 20 THEN 'LICENSE' WHEN 2 THEN NULL WHEN 3 THEN '' ELSE 'same/name' END"
    )
    rows = collect_by_doc_id(
        scan_licenses(
            make_edge_case_corpus(spark, {20: LICENSE_TEXTS["MIT"]}).withColumn(
                "path", path
            )
        )
    )
    expected = dict.fromkeys([*EDGE_CASE_TEXTS, 20], "MIT") | {2: None, 3: None}
    assert {doc_id: row.license for doc_id, row in rows.items()} == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, {})).collect() == []


def test_classifies_all_notices_in_sample_corpus(spark, data_dir):
    license_by_keyword = {
        "MIT": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_keyword["rights"] = ALL_RIGHTS_RESERVED
    rows = collect_by_doc_id(
        scan_licenses(
            read_documents(spark, data_dir).withColumn("path", F.col("doc_id"))
        )
    )
    for doc_id, text in read_texts(data_dir).items():
        candidates = {
            license_by_keyword[word]
            for word in re.findall("MIT(?= License)|Apache|GNU|BY-NC|rights", text)
        }
        assert rows[doc_id].license in (candidates or {None})
