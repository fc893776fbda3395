from lakeload.plans import loading


def test_exports_read_back_equal(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    back = loading.export_csv(spark, data_dir)
    stored = loading.load_history_product_reviews(spark, data_dir)
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    back = loading.export_json(spark, data_dir)
    part = loading.project(loading.user_activity(spark, data_dir).where("ingested_date = '2026-03-22'"),
                           loading.EXPORT_JSON_COLUMNS)
    assert back.exceptAll(part).count() == 0 and part.exceptAll(back).count() == 0
