"""Audit formatted conversations by hashing their parsed content, using only native Spark expressions."""

from pyspark.sql import DataFrame

from leadloom.functions.sql import aliased_columns
from leadloom.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, parse_chats


def chat_digests(
    chats_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars`` per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and ``loss_sha256`` all text under
    the loss mask. Rows with a null ID form one conversation. Partial SHA-256 digests cannot be merged, so parts are
    concatenated before hashing, and a conversation over the 2 GB string limit can be formatted but not hashed.
    Single-part conversations skip the shuffle.
    """
    transcript = r"array_join(transform(turns, each -> concat(each.role, '\n', each.text, '\n')), '') AS transcript"
    parts_df = parse_chats(chats_df, template).selectExpr(
        "* EXCEPT (turns)", "bigint(size(turns)) AS n_turns", transcript
    )
    aggregations = {name: f"sum({name})" for name in ("n_turns", "formatted_chars")}
    for name in ("transcript", "loss_text"):
        aggregations[name] = (
            f"array_join(sort_array(collect_list(struct(part, {name}))).{name}, '')"
        )
    merged_df = (
        parts_df.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(*aliased_columns(**aggregations))
    )
    return merged_df.union(
        parts_df.filter("n_parts = 1").select(*merged_df.columns)
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )
