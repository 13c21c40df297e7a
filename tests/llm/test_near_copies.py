"""Pairs of near copies against all pairs.  All texts are made up."""

import numpy as np

from lapsewise.llm import spot_signatures


def test_every_copy_has_a_pair(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        body = [f"the {' '.join(rng.choice(words, 3))}" for _ in range(20)]
        near = [*body[:-1], "the last words differ"]
        texts += [" ".join(body), " ".join(near), " ".join(body)]
    found = {(r["a"], r["b"]): r["likeness"] for r in spot_signatures.near_copies(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 0.7).collect()}
    anchors = spot_signatures.anchor_hashes()
    signs = [spot_signatures.signatures(t, anchors) for t in texts]
    first = [next(j for j, other in enumerate(signs) if np.array_equal(other, s)) for s in signs]
    want = {(a, b): spot_signatures.likeness(signs[a], signs[b]) for b in range(len(texts)) for a in range(b)
            if first[a] == a and (first[b] in (a, b)) and spot_signatures.likeness(signs[a], signs[b]) >= 0.7}
    assert found == want and len(want) == 24
