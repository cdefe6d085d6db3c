"""Convert reply trees into conversations by selecting the best root-to-leaf paths.

Uses pointer jumping: each self-join doubles the distance from a message to its known ancestor, so a
tree of depth d takes log d joins. These joins use only IDs and scores. The selected paths are then
expanded by replaying the jumps from longest to shortest, and only those paths are joined to the
message text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tillhouse.llm.chat_template import ChatTemplate
from tillhouse.llm.columns import text_or_empty
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import attach
from tillhouse.operators.merge import get_latest_records
from tillhouse.storage.scratch import materialize


def turns_to_messages(turns_df: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Every row becomes a message whose parent is the previous one. Ties on ``turn`` are ordered by
    role and text, null turns sort last, and rows with a null ``conv_id`` form one conversation.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ["turn", "role", "text"])
    )
    row_number = F.row_number().over(turn_window)
    return turns_df.select(
        "conv_id",
        row_number.alias("message_id"),
        nullif(row_number - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def format_reply_trees(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
) -> DataFrame:
    """Format the top ``branches`` paths per conversation (all if None) as training texts.

    ``messages_df`` has ``conv_id``, ``message_id`` and ``parent_id`` (both scoped to the
    conversation), ``role``, ``text`` and ``score``. Each output row has a 1-based ``branch`` rank,
    the mean ``score``, ``message_ids``, the formatted ``text`` and ``loss_spans``. Score ties are
    broken by the longer path, then by the smaller leaf ID.

    A null role or text is treated as empty and a null score as 0; long texts are not truncated. A
    message whose parent is null or missing is a root. Messages with a null ID, or whose ancestry
    contains a cycle, are excluded. Duplicate IDs are resolved by keeping the greatest row by score,
    parent, role and text. A null ``conv_id`` is treated as a regular conversation. Other columns
    are ignored, and empty input produces empty output.
    """
    nodes_df = messages_df.dropna(subset="message_id").select(
        _message_key("message_id").alias("id"),
        _message_key("parent_id").alias("up"),
        *("conv_id", "message_id"),
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
        coalesce(col("score").cast("double"), lit(0.0)).alias("score"),
    )
    nodes_df = materialize(
        get_latest_records(nodes_df, ["id"], ["score", "up", "role", "text"]),
        "messages",
    )
    jump_dfs = _build_ancestor_jumps(nodes_df)
    paths_df = _expand_paths(
        _select_best_leaves(nodes_df, jump_dfs, branches), jump_dfs
    )

    contents_df = nodes_df.select("id", "message_id", "role", "text")
    turns = sort_array(collect_list(struct("depth", "message_id", "role", "text")))
    return (
        attach(paths_df, {"node": contents_df}, spread_by=["branch"])
        .groupBy("conv_id", "branch", "score")
        .agg(turns.alias("turns"))
        .select(
            *(
                "conv_id",
                "branch",
                "score",
                col("turns.message_id").alias("message_ids"),
            ),
            inline(array(template.render(col("turns")))),
        )
    )


def summarize_formatted_text(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests of the turns and loss-masked text from the formatted output alone.

    Compare them with the source to verify that formatting neither dropped nor added content.
    """
    parsed_df = formatted_df.select(
        "conv_id",
        template.parse(col("text")).alias("turns"),
        array_join(template.trained_texts(col("text"), col("loss_spans")), "").alias(
            "loss"
        ),
        length("text").cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _message_key(id_column: str) -> Column:
    """Combine ``conv_id`` and a message ID into one join key so skewed parents can be salted."""
    composite_key = to_json(
        array(col("conv_id").cast("string"), col(id_column).cast("string"))
    )
    return when(isnotnull(id_column), composite_key)


def _build_ancestor_jumps(nodes_df: DataFrame) -> list[DataFrame]:
    """Build a jump table per level k, mapping active messages to their 2**k-th ancestor, ``up``.

    ``depth`` and ``total`` are the count and score sum of the messages traversed. ``up`` is null
    once the traversal includes the root. In a forest, every iteration resolves at least one active
    message; if none is resolved, the rest lead into cycles. A resolved message stays in the lookup
    table only if it was used in the previous iteration, so one deep thread does not force all the
    others to be reprocessed at every level.
    """
    parents_df = nodes_df.select("id", col("id").alias("parent"))
    initial_df = attach(
        nodes_df.select("id", "up", "score"), {"up": parents_df}, spread_by=["id"]
    )
    initial_df = initial_df.select("id", "parent", lit(1), "score").toDF(
        "id", "up", "depth", "total"
    )
    ancestors_df = materialize(initial_df, "jumps")
    jump_dfs = [ancestors_df]
    while all(jump_dfs[-1].agg(count("up"), count_if(isnull("up"))).first()):
        lookup = {"up": ancestors_df.select("id", struct("*").alias("via"))}
        next_jump_df = attach(
            jump_dfs[-1].dropna(subset="up"), lookup, spread_by=["id"]
        ).selectExpr(
            "id",
            "via.up",
            "depth + via.depth AS depth",
            "total + via.total AS total",
            "via",
        )
        next_jump_df = materialize(next_jump_df, "jumps")
        jump_dfs.append(next_jump_df.drop("via"))
        ancestors_df = jump_dfs[-1].union(
            next_jump_df.filter(isnull("up")).select("via.*").distinct()
        )
    return jump_dfs


def _union_resolved_jumps(jump_dfs: list[DataFrame]) -> DataFrame:
    return union_all(jump_df.filter(isnull("up")) for jump_df in jump_dfs)


def _select_best_leaves(
    nodes_df: DataFrame, jump_dfs: list[DataFrame], branches: int | None
) -> DataFrame:
    """Select the top ``branches`` leaves per conversation by mean path score.

    Spark applies the limit in each task before the shuffle, so a huge thread cannot overload one.
    """
    parent_ids_df = nodes_df.select(col("up").alias("id")).distinct()
    leaves_df = nodes_df.select("id", "conv_id", "message_id").join(
        parent_ids_df, "id", "left_anti"
    )
    mean_score = F.round(col("total") / col("depth"), 9)
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("score"), desc("depth"), "message_id"
    )
    ranked_df = leaves_df.join(_union_resolved_jumps(jump_dfs), "id").withColumn(
        "score", mean_score
    )
    ranked_df = ranked_df.withColumn("branch", F.row_number().over(rank_window))
    if branches is not None:
        ranked_df = ranked_df.filter(col("branch") <= branches)
    return ranked_df.select(
        "conv_id", "branch", "score", col("id").alias("node"), "depth"
    )


def _expand_paths(leaves_df: DataFrame, jump_dfs: list[DataFrame]) -> DataFrame:
    """Return one row per message on each leaf's path. Each iteration adds an ancestor per row."""
    leaves_df = materialize(leaves_df, "leaves")
    paths_df = leaves_df.limit(0)
    for level in reversed(range(len(jump_dfs) - 1)):
        paths_df = paths_df.union(
            leaves_df.filter(col("depth").between(2**level + 1, 2 * 2**level))
        )
        ancestors_df = jump_dfs[level].select("id", "up").dropna()
        current = struct("node", "depth")
        ancestor = struct(
            col("up").alias("node"), (col("depth") - 2**level).alias("depth")
        )
        expanded_df = attach(
            paths_df, {"node": ancestors_df}, spread_by=["branch"]
        ).select("conv_id", "branch", "score", inline(array(current, ancestor)))
        paths_df = materialize(expanded_df.dropna(subset="node"), "paths")
    return paths_df.union(leaves_df.filter(col("depth") == 1))
