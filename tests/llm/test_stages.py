"""A chain of stages resumes in a later application, and starts afresh for other input."""

import subprocess
import sys
from pathlib import Path

import pytest

from clickloom.llm.stages import run_stages
from tests.support import build_local_session, to_sorted_rows


def run_pipeline(
    spark, output_dir: Path, version: int, failing: int | None = None
) -> tuple[list[int], list[tuple]]:
    """Run five stages that each append their digit to the ID, and return the executed stages and result rows."""

    def make_stage(digit: int):
        def append_digit(df):
            executed_stages.append(digit)
            assert digit != failing, "simulated crash"
            return df.selectExpr(f"10 * id + {digit} AS id")

        return f"append_{digit}", append_digit

    executed_stages = []
    return executed_stages, to_sorted_rows(
        run_stages(
            spark.range(1),
            list(map(make_stage, range(1, 6))),
            str(output_dir),
            {"input": version},
        )
    )


def list_persisted_stages(output_dir: Path) -> list[int]:
    return sorted(int(stage_dir.name[0]) for stage_dir in output_dir.iterdir())


def test_failed_run_resumes_in_new_application_and_rebuilds_on_input_change(
    spark, tmp_path
):
    output_dir = tmp_path / "output"
    command = [sys.executable, "-m", __name__, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=300)
    assert list_persisted_stages(output_dir) == [3]

    assert run_pipeline(spark, output_dir, version=1) == ([4, 5], [(12345,)])
    assert run_pipeline(spark, output_dir, version=1) == ([], [(12345,)])
    assert list_persisted_stages(output_dir) == [3, 5]
    assert run_pipeline(spark, output_dir, version=2) == ([1, 2, 3, 4, 5], [(12345,)])


if __name__ == "__main__":
    with pytest.raises(AssertionError, match="simulated crash"):
        run_pipeline(
            build_local_session(Path(sys.argv[1], "checkpoints")),
            Path(sys.argv[1], "output"),
            version=1,
            failing=4,
        )
