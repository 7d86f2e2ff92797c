"""Stored models and indexes follow the tables they were made from."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from threadsift import jobs
from threadsift.sources import tables as S

from .conftest import norm_rows


def test_changed_tables_give_new_results(spark, data_root, tmp_path):
    source, base = f"{data_root}/sf0.001", str(tmp_path)
    for name in (S.COMMENT_TOPIC, S.POST_TOPIC, S.TRAINING_TEXTS, S.TRAINING_SCORES):
        shutil.copy(f"{source}/{name}.parquet", base)

    def keep_part(name, start, stop):
        rows = pq.read_table(f"{source}/{name}.parquet")
        path = f"{base}/{name}.parquet"
        os.remove(path)
        pq.write_table(rows.slice(start, stop), path)

    keep_part(S.COMMENT_TOPIC, 0, 100)
    weights = norm_rows(jobs.train_comment_model(spark, base).collect())
    assert norm_rows(jobs.train_comment_model(spark, base).collect()) == weights
    delivered = jobs.export_documents(spark, base).where("target = 'comments'").count()
    assert delivered == jobs.comment_documents(spark, base).count()
    keep_part(S.COMMENT_TOPIC, 0, 200)  # the log has grown
    grown = jobs.export_documents(spark, base).where("target = 'comments'").count()
    assert grown == jobs.comment_documents(spark, base).count() > delivered
    keep_part(S.TRAINING_SCORES, 0, 20)
    assert norm_rows(jobs.train_comment_model(spark, base).collect()) != weights
