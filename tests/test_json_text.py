"""JSON text repaired by column expressions, against plain recursion over parsed JSON. Broken texts are made up for the tests."""

import json
import random

from pyspark.sql import functions as F

from recordsmith.functions.json_text import is_json, prune_json_text, repair_json_text, unnest_json_text


def not_json(name):
    raise ValueError(name)  # Python reads NaN, which is not JSON


def unnested(value):
    if isinstance(value, dict):
        return {k: unnested(v) for k, v in value.items()}
    if isinstance(value, list):
        return [unnested(v) for v in value]
    if isinstance(value, str) and value.strip(" \t\n\r")[:1] in ("{", "["):
        try:
            return unnested(json.loads(value, parse_constant=not_json))
        except ValueError:
            return value
    return value


def pruned(value, root=True):
    if isinstance(value, dict):
        value = {k: w for k, v in value.items() if (w := pruned(v, False)) is not None}
    elif isinstance(value, list):
        value = [w for v in value if (w := pruned(v, False)) is not None]
    return None if not root and value in ({}, []) and not isinstance(value, (int, str)) else value


def random_value(rng, depth):
    texts = ["", "a", "null", "12", "true", "[12", "{", "[]", "{}", " [1, null] ", " [1]", "é\"q\\", "x,null,", "},{", ":", "\n[2]", '"', "\\", "[1] x", "[1],2", "a\tb/ ", "[NaN]", "['a']"]
    kind = rng.randrange(8 if depth else 4)
    if kind < 2:
        return rng.choice(texts)
    if kind < 4:
        return rng.choice([None, 0, -1.5, 10**20, True, False, {}, []])
    inner = ([random_value(rng, depth - 1) for _ in range(rng.randrange(4))] if kind < 6
             else {rng.choice(texts + ["k", "name", "z"]): random_value(rng, depth - 1) for _ in range(rng.randrange(4))})
    return json.dumps(inner, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])) if rng.random() < 0.4 else inner


def test_repair_equals_recursion_over_parsed_values(spark):
    rng = random.Random(3)
    values = [random_value(rng, 5) for _ in range(1500)]
    deep = "[1]"
    for _ in range(9):
        deep = json.dumps({"in": [deep, None]})
    values += [json.loads(deep), {"a": [[[[[[{"b": [None, {}, [None]]}]]]]]], "c": [None] * 3000}, {"long": json.dumps({f"k{i}": 'a"b' for i in range(3000)})}]
    texts = [json.dumps(v, indent=rng.choice([None, 2])) for v in values]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = df.select("id", unnest_json_text(F.col("text")).alias("u"), prune_json_text(F.col("text")).alias("p"), repair_json_text(F.col("text")).alias("r"))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    for row in found.collect():
        value = values[row.id]
        assert json.loads(row.u) == unnested(value), texts[row.id]
        assert json.loads(row.p) == pruned(value), texts[row.id]
        assert json.loads(row.r) == pruned(unnested(value)), texts[row.id]


def test_text_that_is_not_json_stays(spark):
    texts = [None, "", "{", "[1] 2", "[1],2", "{'a': 1}", "[NaN]", '{"a": "\\ud800"}', "plain", '"[1', "[null"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    for row in df.select("id", is_json(F.col("text")).alias("ok"), repair_json_text(F.col("text")).alias("r")).collect():
        assert not row.ok and row.r == texts[row.id]
