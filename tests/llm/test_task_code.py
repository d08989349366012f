"""Test that executor-side code can be unpickled in a process that cannot import this library."""

import subprocess
import sys

from pyspark import cloudpickle

from countwise.llm import bwt, chat, decontamination, fragments, simhash, warc
from countwise.llm.ftrl import FtrlLearner
from countwise.llm.page_outline import PageOutline
from countwise.llm.toxicity import ToxicityModel

TASK_CODE = [
    bwt.build_transform,
    bwt.merge_transforms,
    chat.locate_turns,
    decontamination._BenchmarkBlock,
    fragments._describe_batches,
    simhash._join_and_verify,
    warc._read_records,
    warc._write_bundles,
    FtrlLearner,
    PageOutline,
    ToxicityModel,
]


def test_task_code_unpickles_without_library_installed():
    script = "import pickle, sys; sys.modules['countwise'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(TASK_CODE), check=True
    )
