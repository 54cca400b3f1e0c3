"""Exported interviews are compressed JSON."""

import gzip
import json

from dialkit.plans import survey
from dialkit.sources.tables import Tables


def test_export_is_compressed_json(spark, sf0001, tmp_path):
    stored = survey.export_interviews(Tables(spark, sf0001), str(tmp_path / "interviews"))
    files = list((tmp_path / "interviews").glob("part-*.json.gz"))
    ids = [json.loads(line)["dj_record_ext_id"] for f in files for line in gzip.open(f, "rt", encoding="utf-8")]
    assert ids and sorted(ids) == sorted(r[0] for r in stored.select("dj_record_ext_id").collect())
