"""Test that task code can be deserialized on executors without the library installed."""

import subprocess
import sys

from pyspark import cloudpickle

from tillhouse.llm import (
    byte_bpe,
    chunked,
    derivatives,
    sentence_pieces,
    shingles,
    top_k,
)


def test_task_code_unpickles_without_package_installed(tmp_path):
    task_objects = [
        chunked,
        shingles,
        byte_bpe.load_encoder,
        derivatives._derive_from_record,
        top_k.Shard,
    ]
    task_objects += [sentence_pieces.PieceEncoder, sentence_pieces.PieceDecoder]
    unpickle_script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", unpickle_script]
    subprocess.run(
        command, input=cloudpickle.dumps(task_objects), cwd=tmp_path, check=True
    )
