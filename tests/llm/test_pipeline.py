"""The corpus pipeline from end to end on made-up tables, odd rows included."""

from collections import defaultdict

import corpus_pipeline
from llm.helpers import documents, labels


def test_pipeline_on_odd_rows_and_empty_tables(spark, tmp_path):
    frame = documents(spark, 60)
    copy = frame.where("doc_id = 0").selectExpr("doc_id + 1000 AS doc_id", *frame.columns[1:])
    no_id = frame.where("doc_id = 3").selectExpr("CAST(NULL AS long) AS doc_id", "reverse(text) AS text", *frame.columns[2:])
    for name, rows in (("odd", frame.union(copy).union(no_id)), ("empty", frame.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels(spark, [(1, 1, 0), (2, 0, None), (None, 1, 1)]).write.parquet(f"{tmp_path}/{name}/labels.parquet")
    pieces, sequences = corpus_pipeline.run(spark, f"{tmp_path}/odd").collect(), defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(size for _, size in places[:n]) for n in range(len(places))]
        assert sum(size for _, size in places) <= 2048
    packed = {piece.doc_id for piece in pieces}
    assert len(packed) > 20 and 1000 not in packed
    assert not corpus_pipeline.run(spark, f"{tmp_path}/empty").collect()
