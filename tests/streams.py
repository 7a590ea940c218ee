"""Helpers for writing input to streaming jobs and simulating crashes."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from rillwork.streaming.runner import Pace
from tests import dirty_tables


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before Spark committed the last batch."""
    commits_dir = output_dir / "_checkpoint" / "stream" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def add_text_file(directory: Path, lines: list[str], name: str | None = None) -> None:
    """Write a text file to ``directory`` with a later modification time than the existing files."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    path = directory / (name or f"lines-{file_index}.txt")
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    os.utime(path, (1_700_000_000 + file_index, 1_700_000_000 + file_index))


def run_with_simulated_crash(
    job: Callable[..., Any],
    base_dir: Path,
    table: str,
    batches: Sequence[list[tuple]],
    **final_run_kwargs,
) -> Any:
    """Run ``job(source, output)`` with one micro-batch per item in ``batches``.

    If there are several, simulate a crash after the first so that the job replays it.
    """
    locations = {"source": str(base_dir / "in"), "output": str(base_dir / "out")}
    for batch_index, rows in enumerate(batches):
        dirty_tables.deliver(base_dir / "in", table, rows)
        if batch_index == 0 and len(batches) > 1:
            job(**locations)
            delete_last_commit(base_dir / "out")
    return job(**locations, pace=Pace(files_per_batch=1), **final_run_kwargs)
