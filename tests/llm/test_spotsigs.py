"""SpotSigs fingerprints and their likeness on made-up texts."""

from xxhash import xxh32_intdigest

from loanbook.llm.spotsigs import fingerprint, jaccard, likeness, pack, signatures


def test_chains_follow_anchors_and_skip_common_words():
    chains = ("\x01 quick brown", "the quick brown", "is log ", "a log ")
    assert signatures("The quick, and brown fox is on a log") == {xxh32_intdigest(c.encode()) for c in chains}
    assert signatures(None) == signatures("") == signatures("the of\n--") == set()


def test_likeness_is_the_share_of_common_signatures(spark):
    long_text = " ".join(f"the word{i} next{i}" for i in range(20_000))
    rows = [("the red fox. the blue sky", "the red fox. the green sea"), ("the red fox", "the red fox"), (None, ""), ("the red fox", None),
            (long_text, long_text + " the end comes")]
    texts = spark.createDataFrame(rows, "a string, b string").select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    found = [r[0] for r in texts.select(likeness("a", "b")).collect()]
    assert found[1:4] == [1.0, 1.0, 0.0] and found[4] > 0.999
    x, y = (signatures(t) for t in rows[0])
    assert found[0] == len(x & y) / len(x | y)


def test_lengths_rule_pairs_out():
    small, large = pack({1, 2}), pack(set(range(1, 11)))
    assert jaccard(small, large) == 0.2 and jaccard(small, large, 0.3) == 0.0
