"""Record batches per window and the warehouse export, checked by brute force."""

from __future__ import annotations

import json
import uuid
from grainline.plans.warehouse import course_export


def test_course_export_writes_text_values(spark, sf001, tmp_path):
    location = str(tmp_path / "courses")
    courses = spark.read.parquet(f"{sf001}/courses.parquet")
    courses.write.parquet(location)
    name = f"courses_{uuid.uuid4().hex[:8]}"
    spark.catalog.createTable(name, path=location, source="parquet")
    got = {r.course_id: json.loads(r.json) for r in course_export(spark, name).collect()}

    def text(v):
        if isinstance(v, bool):
            return "true" if v else "false"
        return repr(v) if isinstance(v, float) else str(v)

    expected = {
        r.course_id: {k: text(v) for k, v in r.asDict().items() if v is not None}
        for r in courses.collect()
    }
    assert got == expected
