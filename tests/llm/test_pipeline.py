import zlib

import numpy as np

import corpus_pipeline
from marquee.llm import packing


def test_result_holds_the_token_ids(spark, sf01):
    packed = corpus_pipeline.run(spark, sf01)
    rows = packed.collect()
    assert rows and all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    assert sum(len(r.ids) for r in packing.sequences(packed).collect()) == sum(r.length for r in rows)
