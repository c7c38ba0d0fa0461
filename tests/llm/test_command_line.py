import pyarrow.parquet as pq

from lateline.llm.__main__ import main
from lateline.llm.token_shards import read_sequences
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, write_corpus


def test_jobs_write_parquet_table_or_custom_files(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=make_documents(EDGE_CASE_TEXTS))

    for job in ("document_fingerprints", "training_order"):
        main([job, "--data", data_dir, "--output", f"{tmp_path}/{job}"])

    table = pq.read_table(next(tmp_path.glob("document_fingerprints/version-*")))
    assert table.column_names == ["doc_id", "hashes", "positions"] and len(
        table
    ) == len(EDGE_CASE_TEXTS)
    assert {
        len(sequence) for sequence in read_sequences(f"{tmp_path}/training_order")
    } == {2048}
