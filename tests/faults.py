"""Helpers for injecting faults and inspecting their effect on data files."""

from pathlib import Path


def crash_after(monkeypatch, target, method_name):
    """Patch a method to raise once after it completes, simulating an application crash."""
    original = getattr(target, method_name)

    def call_then_raise(*args):
        original(*args)
        monkeypatch.setattr(target, method_name, original)
        raise ConnectionError("the cluster is gone")

    monkeypatch.setattr(target, method_name, call_then_raise)


def get_file_mtimes(folder, pattern="*"):
    """Return the mtime of each table data file under ``folder``, keyed by relative path."""
    relative_paths = (
        path.relative_to(folder)
        for path in Path(folder).rglob("part-*")
        if path.match(pattern)
    )
    return {
        path: Path(folder, path).stat().st_mtime_ns
        for path in relative_paths
        if not path.parts[0].startswith("_")
    }


def corrupt_parquet_pages(path: Path):
    """Zero a Parquet file's pages but not its footer, so that it can be skipped but not read."""
    content = path.read_bytes()
    footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + bytes(footer_start - 4) + content[footer_start:])
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
