"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ter nus bra ö ché vi dun sol pa re ñu tis wor".split()
SHORT_WORDS = "the of and to in is a".split()

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two WORDS",
    "\x00nul\x00 \x1c\x1d sep\x7f",
    "It's they'LL we've 'd '' don't.'s,'t",
    "a\u00a0 b\u2003 \u2003 c\u0085\n d\u3000  e\u2028 ",
    "ÉCOLE İstanbul ΣΟΦΟΣ e\u0301 J\u030c ǅ ß",
    "中文没有空格，" * 40,
    "😀👍🏽 𝒳𝒴 ١٢٣ ½ 3.14, 1,000!!",
    "<|endoftext|> x<|startoftext|>. <|ENDOFTEXT|>",
    "trailing   \n\n\n  leading \r\n\r\n",
    "a" * 3000,
    " ab" * 700,
    "=" * 501 + " " * 300 + "0" * 257,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "variant row spans start end label score held_out count edges kept shard".split()
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(SHORT_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))

    return " ".join(
        generate_word() + rng.choice([""] * 12 + [",", "."]) for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, texts: dict | list, partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from an id-to-text mapping or a list of (id, text) pairs."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    table = pa.table(
        list(zip(*rows)) or [[], []], pa.schema(list(SCHEMAS["documents"])[:2])
    )
    return spark.createDataFrame(table).repartition(partitions)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, unusual and long texts, duplicates, shared passages and extreme ids."""
    shared_passage = generate_text(900, 70)
    benchmark_text = generate_text(901, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60) for seed in range(12)),
        *(
            f"{generate_text(20 + seed, 30)} {shared_passage} {generate_text(30 + seed, 30)}"
            for seed in range(4)
        ),
        *[generate_text(0, 60)] * 3,
        f"{generate_text(40, 20)} {benchmark_text.upper()}",
        generate_text(41, 12_000),
        generate_text(41, 12_000) + " more",
    ]
    ids = [*range(-3, len(texts) - 4), 2**62]
    rng = random.Random(0)
    vectors = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(30)] + [
        [0.5] * 4
    ] * 15
    vectors += [
        None,
        [1, None, 0, 0],
        [float("nan")] * 4,
        [float("inf"), 0, 0, 0],
        [0] * 4,
    ]
    return {
        "documents": [
            (
                doc_id,
                text,
                None if doc_id % 2 else "en",
                None,
                text and len(text) or None,
            )
            for doc_id, text in zip(ids, texts)
        ],
        "labels": [
            (n, [1, 1, 1, None][n % 4], [0, 1, None][n % 3]) for n in range(-3, 60)
        ],
        "benchmark": [
            (10, benchmark_text),
            (9, benchmark_text),
            (2, "two words"),
            (3, None),
            (4, "..."),
            (10, benchmark_text),
        ],
        "embeddings": [
            (50 * index, vector) for index, vector in enumerate(vectors, -1)
        ],
    }


def write_tables(
    output_dir: Path, tables: dict[str, list[tuple]], extra_columns: list[str] = ()
) -> str:
    """Write all four tables with ``extra_columns`` appended. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, schema)
        for column in extra_columns:
            table = table.append_column(column, pa.repeat(column, len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=8)
    return str(output_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def read_texts(data_dir: str) -> dict[int, str]:
    return {
        doc_id: text or ""
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    }
