"""Tests for exports to an embedded Derby database and to bulk-copy text files."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom import schemas
from chainloom.plans.compaction import compact
from chainloom.plans.loader import load_chain
from chainloom.plans.workspace import create_imported_ledger
from chainloom.schemas import FEED
from chainloom.sinks import copy_text
from chainloom.sources.feed import get_first_valid_deliveries
from tests.builders import digest, frame


@pytest.fixture(scope="module")
def views(spark, tangled_dir) -> dict[str, DataFrame]:
    return create_imported_ledger(spark, tangled_dir).views()


def test_text_export_replaces_previous_export_only_on_success(spark, tmp_path):
    def read_current_export() -> str:
        export_dir = Path(
            copy_text.get_current_export_paths(spark, str(tmp_path))["outputs"]
        )
        return "".join(path.read_text() for path in export_dir.glob("part-*"))

    def build_outputs_df(*row) -> DataFrame:
        return frame(spark, [row], schemas.OUTPUTS)

    copy_text.export(
        spark, {"outputs": build_outputs_df(1, 0, "a", None)}, str(tmp_path)
    )
    assert read_current_export() == "1|0|a|\\N\n"

    failing_df = build_outputs_df(2, 0, "a", None).withColumn(
        "index", F.expr("int(raise_error(address))")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        copy_text.export(spark, {"outputs": failing_df}, str(tmp_path))
    assert read_current_export() == "1|0|a|\\N\n"

    copy_text.export(
        spark, {"outputs": build_outputs_df(None, 7, "a|\\\n", b"\xab")}, str(tmp_path)
    )
    assert read_current_export() == "\\N|7|a\\|\\\\\\n|\\\\xAB\n"


def test_table_directory_contains_only_latest_export(spark, tmp_path, monkeypatch):
    def export_and_read_values(value: int) -> dict[str, str]:
        outputs_df = frame(spark, [(value, 0, "a", None)], schemas.OUTPUTS)
        copy_text.export(spark, {"outputs": outputs_df}, str(tmp_path))
        part_files = [path for path in tmp_path.rglob("part-*") if path.stat().st_size]
        return {
            path.relative_to(tmp_path).parts[0]: path.read_text()[0]
            for path in part_files
        }

    assert [export_and_read_values(1), export_and_read_values(2)] == [
        {"outputs": "1"},
        {"outputs": "2"},
    ]
    monkeypatch.setattr(copy_text, "_own_exports", {})
    assert export_and_read_values(3) == {"outputs": "3", "_replaced": "2"}

    (tmp_path / "inputs").mkdir()
    with pytest.raises(FileExistsError, match="not an export"):
        copy_text.export(
            spark, {"inputs": frame(spark, [], schemas.INPUTS)}, str(tmp_path)
        )
