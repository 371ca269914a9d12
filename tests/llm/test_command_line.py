"""Test the corpus CLI using the shared test SparkSession."""

import re

from epiledger.llm import __main__ as command_line
from epiledger.llm.queries import read_table


def test_job_writes_output(spark, medium_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["license_findings", medium_dir, str(tmp_path / "found")])
    findings_df = spark.read.parquet(str(tmp_path / "found"))
    for row in findings_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id", "full"
    ).collect():
        assert bool(row.licenses) == bool(
            re.search("(?i)license|rights reserved", row.text)
        )
