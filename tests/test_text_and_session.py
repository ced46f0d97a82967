import pytest
from pyspark.sql import functions as F

from vitrine import session
from vitrine.functions import text


def test_payment_spellings_fold_to_one_label(spark):
    # Spellings as tills type them, including an unknown one.
    rows = [("Espèces",), (" Espèces",), ("ESPECES",), ("especes",), ("CB",), ("Carte bancaire",),
            ("Mobile  Money",), ("mobile money",), ("Virement",), ("Chèque",), (None,)]
    df = spark.createDataFrame(rows, "p string")
    got = [r.label for r in df.select(text.canonical_payment_method(F.col("p")).alias("label")).collect()]
    assert got == ["Espèces"] * 4 + ["Carte bancaire"] * 2 + ["Mobile Money"] * 2 + \
        ["Virement", "Autre", None]


def test_status_folding(spark):
    df = spark.createDataFrame([("repare",), (" REPARE ",), ("en_cours",), ("Remplacé",)], "s string")
    got = [r.s for r in df.select(text.canonical_status(F.col("s")).alias("s")).collect()]
    assert got == ["REPARE", "REPARE", "EN_COURS", "REMPLACE"]


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    a, b = session.new_work_dir(spark, "job"), session.new_work_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_missing_checkpoint_folder_is_an_error():
    class NoConf:
        class conf:
            @staticmethod
            def get(key, default=None):
                return default

        class sparkContext:
            @staticmethod
            def getCheckpointDir():
                return None

    with pytest.raises(RuntimeError):
        session.checkpoint_root(NoConf)
