"""When receivers exceed the fan-out limit, relays must bound the message count without changing results."""

from collections import Counter

import numpy as np
import pytest

from landlattice.llm import exchange
from landlattice.llm.jaccard import jaccard_components
from landlattice.llm.language_model import train_kneser_ney
from landlattice.llm.substrings import remove_repeated_passages
from tests.llm.texts import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_words,
)


def make_corpus(num_docs):
    return [
        (
            i,
            " ".join(
                generate_words(400, i % (num_docs - 5)) + generate_words(60, -1 - i % 7)
            ),
        )
        for i in range(num_docs)
    ]


def test_relayed_results_match_direct_delivery(spark, monkeypatch):
    docs = make_documents_df(spark, make_corpus(40) + make_edge_case_documents())

    def collect_results():
        scores = (
            train_kneser_ney(docs, order=2, shard_text_bytes=30_000)
            .score(docs)
            .selectExpr("doc_id", "round(score, 6)")
        )
        deduplicated = remove_repeated_passages(docs, group_bytes=17_000).drop(
            "removed_spans"
        )
        return [
            collect_multiset(result)
            for result in (
                scores,
                deduplicated,
                jaccard_components(docs, group_bytes=50_000),
            )
        ]

    direct_results = collect_results()
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    assert collect_results() == direct_results


@pytest.mark.parametrize("count, hops", [(6, 1), (30, 2), (150, 3)])
def test_messages_per_hop_are_bounded_by_fan_out(spark, monkeypatch, count, hops):
    monkeypatch.setattr(exchange, "FAN_OUT", 6)
    router = exchange.MessageRouter(count, np.int16)
    message_counts = []
    original_fn = exchange._dealt
    monkeypatch.setattr(
        exchange,
        "_dealt",
        lambda df, *args: message_counts.append(df.count()) or original_fn(df, *args),
    )

    def send(table):
        sender_id = table["id"][0].as_py()
        return router.write(
            sender_id,
            np.arange(count, dtype=np.int32),
            [np.arange(count, dtype=np.uint64), np.full(count, sender_id, "i2")],
        )

    def receive(inbox):
        (keys, values), senders = router.read(inbox)
        is_routed_correctly = set(keys) == {exchange.get_receiver(inbox)} and sorted(
            senders
        ) == list(range(count))
        return inbox.select(["receiver"])[
            : int(is_routed_correctly and np.array_equal(values, senders))
        ]

    inboxes = router.deliver(
        spark.range(count).groupBy("id").applyInArrow(send, exchange.MESSAGE_SCHEMA)
    )
    assert collect_multiset(inboxes.applyInArrow(receive, "receiver int")) == Counter(
        zip(range(count))
    )
    assert len(message_counts) == hops and max(message_counts) <= 1.2 * 6 * count
