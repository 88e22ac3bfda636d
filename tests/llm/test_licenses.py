import random
import textwrap
from collections import Counter
from itertools import combinations, pairwise

from pyspark.sql.functions import lit, size

from tests.llm.support import create_documents_df, generate_text
from tests.support import assert_same_rows, to_dicts, read_dicts
from tillhouse.llm import jobs, licenses
from tillhouse.llm.license_templates import TEMPLATES


def test_identifies_each_license_template_in_code_comment(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            f"{generate_text(rng, 50)}\n{textwrap.indent(textwrap.fill(text.upper(), 60), ' * ')}\n",
            name,
        )
        for i, (name, text) in enumerate(TEMPLATES)
    ]
    result_df = licenses.scan_licenses(create_documents_df(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", "license", "dice", size("matches")),
        [(i, name, 1.0, 1) for i, _, name in rows],
    )


def test_length_pruning_preserves_best_match():
    rng = random.Random(2)

    def generate_line():
        return " ".join(rng.choices("abcd", k=rng.randint(1, 6)))

    templates = [
        (str(i), " ".join(generate_line() for _ in range(1 + i % 4))) for i in range(12)
    ]
    scanner = licenses._LicenseScanner(templates, 0.7)
    n_matched = 0
    for _ in range(300):
        lines = [generate_line() for _ in range(rng.randint(1, 7))]
        reference_scores = []
        for start, end in combinations(range(len(lines) + 1), 2):
            passage_bigrams = Counter(pairwise(" ".join(lines[start:end]).split()))
            for _, text in templates:
                template_bigrams = Counter(pairwise(text.split()))
                n_shared = (passage_bigrams & template_bigrams).total()
                n_total = passage_bigrams.total() + template_bigrams.total()
                reference_scores += (
                    [3 * n_shared - n_total]
                    if n_shared and 2 * n_shared / n_total >= 0.7
                    else []
                )
        matches = scanner.matches("\n".join(lines))
        top_scores = [round(m.shared_bigrams * (3 - 2 / m.dice)) for m in matches[:1]]
        assert top_scores == sorted(reference_scores)[-1:]
        n_matched += bool(matches)
    assert 30 < n_matched < 290


def test_reports_spans_for_modified_and_multiple_licenses(spark):
    bsd = next(text for name, text in TEMPLATES if name == "BSD-3-Clause").strip()
    bsd = bsd.replace("the copyright holder nor", "Example Widgets Ltd nor").replace(
        "2. ", "- "
    )
    text = (
        f"© Nobody. All rights reserved.\n{bsd}\nPictures. Released under CC BY-SA 4.0"
    )
    row = licenses.scan_licenses(create_documents_df(spark, [(1, text)])).first()
    assert row.license == "BSD-3-Clause" and 0.9 < row.dice < 1
    assert [
        (match.license, text[match.start : match.end].strip()) for match in row.matches
    ] == [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        ("BSD-3-Clause", bsd),
        ("CC-BY-SA-4.0", "Released under CC BY-SA 4.0"),
    ]


def test_handles_edge_case_rows(spark):
    notice = "Licenced under the MIT licence.\n"
    rows = [
        (1, None),
        (2, ""),
        (None, "Licensed under the Fishing License."),
        (3, notice),
        (3, notice),
    ]
    rows += [(4, generate_text(random.Random(3), 200_000) + ". " + notice * 3000)]
    docs = create_documents_df(spark, rows).withColumns(
        {c: lit(c) for c in ("license", "fields")}
    )
    assert_same_rows(
        licenses.scan_licenses(docs).select("doc_id", "license", size("matches")),
        [
            (1, None, 0),
            (2, None, 0),
            (None, None, 0),
            *[(3, "MIT", 1)] * 2,
            (4, "MIT", 3000),
        ],
    )
    assert licenses.scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_document_licenses_job_detects_license_notices(spark, medium_dir):
    result = to_dicts(jobs.document_licenses(spark, medium_dir))
    docs = read_dicts(medium_dir, "documents")
    expected_ids = {
        doc["doc_id"]
        for doc in docs
        if "icense" in doc["text"] or "rights reserved" in doc["text"]
    }
    assert len(result) == len(docs)
    assert (
        expected_ids
        and {row["doc_id"] for row in result if row["license"]} == expected_ids
    )
