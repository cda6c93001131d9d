import platform
import subprocess
import sys
from pathlib import Path

import pytest

import offerloom

# Keep every hundredth block allocated so that the fragmented heap cannot shrink automatically.
WORKER_SCRIPT = """
import mmap
from pathlib import Path
import pyarrow as pa
from offerloom.llm.batches import portions

def resident_after_a_batch():
    list(portions(pa.record_batch({"text": ["a"]}), "text", 1))
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

before = resident_after_a_batch()
blocks = [b"x" * (50_000 + n % 2) for n in range(2_000)][99::100]
print(resident_after_a_batch() - before)
"""


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the heap of glibc"
)
def test_worker_releases_freed_memory_to_os():
    root = Path(offerloom.__file__).parents[1]
    assert (
        int(subprocess.check_output([sys.executable, "-c", WORKER_SCRIPT], cwd=root))
        < 20e6
    )
