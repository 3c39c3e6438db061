"""Stored tables: replaced by part, found by later runs, unharmed by stopped ones."""

import pytest
from test_operators import CLEAN_SCHEMA, clean_row

from pacelab.operators import assemble
from pacelab.store import TableStore

SCHEMA = "race string, year int, idp string, note string"


def rows(spark, *found):
    return spark.createDataFrame(found, SCHEMA)


def put(store, df, name="t", **how):
    with store.update() as update:
        return update.replace(name, df, **how)


def notes(df):
    return sorted(tuple(r) for r in df.collect())


A18, A19, B19 = ("A", 2018, "1", "x"), ("A", 2019, "1", None), ("B b/%=é", 2019, "007", "")


def test_a_later_run_replaces_changed_parts_only(spark, tmp_path):
    assert sorted(put(TableStore(spark, str(tmp_path)), rows(spark, A18, A19, A19, B19))) == [A18[:2], A19[:2], B19[:2]]
    store = TableStore(spark, str(tmp_path))  # another run finds what the first one stored
    before = store.read("t")
    assert notes(before.where("year = 2019")) == sorted([A19, A19, B19], key=lambda r: (r[0], r[1]))
    assert put(store, rows(spark, B19, A19, A19, A18)) == []
    assert store.version() == 1
    new = (*A18[:3], "new")
    assert sorted(put(store, rows(spark, new, A19, B19))) == [A18[:2], A19[:2]]
    assert {p.values: p.version for p in store.parts("t")} == {A18[:2]: 2, A19[:2]: 2, B19[:2]: 1}
    assert notes(store.read("t").where("note IS NOT NULL")) == [new, B19]
    assert before.count() == 4  # readers keep the rows they started with


def test_parts_without_rows_go_or_stay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    put(store, rows(spark, A18, A19, B19))
    assert put(store, rows(spark, A19), covers=[("A",)]) == [A18[:2]]
    assert {p.values for p in store.parts("t")} == {A19[:2], B19[:2]}
    assert put(store, rows(spark), covers=[]) == []
    put(store, rows(spark))
    assert store.parts("t") == [] and store.read("t").collect() == [] and store.read("t").columns == ["race", "year", "idp", "note"]


def test_a_stopped_update_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    put(store, rows(spark, A18, A19))
    with pytest.raises(RuntimeError), store.update() as update:
        update.replace("t", rows(spark, (*A18[:3], "half done")))
        update.replace("other", rows(spark, A18))
        raise RuntimeError("stopped between two tables")
    assert notes(store.read("t").where("year = 2018")) == [A18]
    with pytest.raises(LookupError):
        store.read("other")


def test_only_chosen_parts_are_read(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    put(store, rows(spark, A18, A19, B19))
    chosen = store.read("t", race="A", year=[2019, 2020])
    assert notes(chosen.fillna("")) == [(*A19[:3], "")]
    plan = chosen._jdf.queryExecution().toString()
    assert "year#" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert chosen.select("_metadata.file_path").distinct().count() == 1


@pytest.mark.parametrize("how", [{}, {"save": assemble.save_csv, "load": assemble.load_csv}])
def test_batches_are_added_once(spark, tmp_path, how):
    store = TableStore(spark, str(tmp_path))
    for batch, found in (("monday", A18), ("tuesday", B19), ("monday", A18)):
        with store.update() as update:
            added = update.append("log", rows(spark, found), batch, **how)
    assert not added
    loaded = store.read("log", how["load"]) if how else store.read("log")
    assert notes(loaded) == [(*A18, "monday"), (*B19, "tuesday")]


def test_csv_export_keeps_every_text(spark, tmp_path):
    # Texts made up to break a careless CSV writer.
    texts = [None, "", " ", "\\N", "\\", 'a,"b"\\"', "one\ntwo\r\n", '"', "é ☃ ", "#x", "007", "\t", "007"]
    df = rows(spark, *[("New York", 2019, "1", t) for t in texts])
    store = TableStore(spark, str(tmp_path))
    for _ in range(2):
        put(store, df, save=assemble.save_csv, load=assemble.load_csv)
        back = store.read("t", assemble.load_csv)
        assert back.schema == df.schema
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_stored_rows_keep_types_and_repeats(spark, tmp_path):
    df = spark.createDataFrame([clean_row("007"), clean_row("007"), clean_row("8", race="São 1/2")], CLEAN_SCHEMA)
    store = TableStore(spark, str(tmp_path))
    put(store, df)
    back = store.read("t")
    assert back.schema == df.schema and back.exceptAll(df).count() == df.exceptAll(back).count() == 0
