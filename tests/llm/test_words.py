"""Test the array kernels used by the corpus operators against plain Python implementations."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slatemill.llm.components import connected_components, find_local_roots
from slatemill.llm.tiles import assign_tiles
from slatemill.llm.words import ALPHANUMERIC, VERBATIM, WordBatch
from tests.llm.corpus import find_connected_components
from tests.support import frame

hypothesis_settings = settings(deadline=None, database=None)
texts = st.lists(
    st.none() | st.text("aaaaaaaaaaaB1 .\n\x00é入🙂", max_size=60), max_size=6
)


@hypothesis_settings
@given(texts)
def test_tokenization_matches_regex_and_hashes_match_only_for_equal_words(texts):
    for mode, pattern in (
        (VERBATIM, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        encoded = [(text or "").encode() for text in texts]
        expected = [
            re.findall(pattern, text if mode is VERBATIM else text.lower())
            for text in encoded
        ]
        words = WordBatch.of(pa.array(["skipped", *texts])[1:], mode)
        assert words.joined().to_pylist() == [
            b" ".join(doc_words) for doc_words in expected
        ]
        all_words = sum(expected, [])
        hashes = words.hashes().tolist()
        assert (
            len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))
        )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_root_is_smallest_node_in_component(edges):
    roots = find_local_roots(30, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == find_connected_components(range(30), edges)


def test_tiles_cover_cross_cluster_pairs_once_and_scale_linearly_for_large_cluster(
    spark,
):
    clusters = {member: 0 if member < 400 else member // 2 for member in range(430)}
    rows = [(1, member, cluster, 1) for member, cluster in clusters.items()] + [
        (2, member, 0, 1) for member in range(400)
    ]
    tiles = {}
    for row in assign_tiles(
        frame(spark, "bucket INT, id BIGINT, clan BIGINT, weight INT", rows),
        ["bucket"],
        10,
    ).collect():
        tiles.setdefault((row.bucket, row.low, row.high), []).append(row)
    candidate_pairs = [
        (left.id, right.id)
        for (_, low, high), members in tiles.items()
        for left in members
        for right in members
        if left.id < right.id
        and left.clan != right.clan
        and {left.chunk, right.chunk} == {low, high}
    ]
    assert sorted(candidate_pairs) == [
        (a, b)
        for a in clusters
        for b in clusters
        if a < b and clusters[a] != clusters[b]
    ]
    assert len(tiles) <= 3 * 43 and max(map(len, tiles.values())) < 40


def test_connected_components_handles_long_chain_star_and_duplicate_edges(spark):
    edges = [
        *pairwise(range(-5, 25)),
        *((2**62, leaf) for leaf in range(100, 400)),
        (50, 51),
        (51, 50),
        (50, 51),
    ]
    components_df = connected_components(
        frame(spark, "a BIGINT, b BIGINT", [*edges, (70, 70), (71, None)])
    )
    assert dict(components_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
