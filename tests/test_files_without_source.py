"""Files that lie outside any source folder are reported too."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from clinlake.plans.ingest import ingest_quality_report
from clinlake.plans.reports import stratified_document_sample


def test_files_without_source_are_kept(spark, tiny_dir, tmp_path):
    rows = pq.read_table(f"{tiny_dir}/doc_files.parquet")
    moved = pa.array([f"file:///{i}.xml" if i % 2 else p for i, p in enumerate(rows["file_path"].to_pylist())])
    place = rows.schema.get_field_index("file_path")
    pq.write_table(rows.set_column(place, "file_path", moved), tmp_path / "doc_files.parquet")
    report = {r.source: r.listed_rows for r in ingest_quality_report(spark, str(tmp_path)).collect()}
    assert sum(report.values()) == rows.num_rows
    assert report[None] == rows.num_rows // 2
    assert None in {r.source for r in stratified_document_sample(spark, str(tmp_path)).collect()}
