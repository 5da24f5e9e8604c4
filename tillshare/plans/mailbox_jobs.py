"""Support-mailbox jobs over a folder of input tables; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillshare.operators.mailbox import conversations

QUOTED_CONVERSATIONS_SQL = r"""WITH RECURSIVE lines AS (
  SELECT message_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM messages
), placed AS (
  SELECT message_id, place, CASE WHEN starts_with(line, '>') THEN regexp_replace(line, '^>[> ]*', '') ELSE line END AS content,
         CASE WHEN starts_with(line, '>') THEN length(replace(regexp_extract(line, '^>[> ]*'), ' ', '')) ELSE 0 END AS depth
  FROM lines
), levels AS (
  SELECT message_id, depth, trim(regexp_replace(string_agg(content, ' ' ORDER BY place), '[ \t\r\n]+', ' ', 'g')) AS content
  FROM placed GROUP BY message_id, depth
), parsed AS (
  SELECT message_id, coalesce(max(content) FILTER (WHERE depth = 0), '') AS own_text,
         coalesce(max(content) FILTER (WHERE depth = 1), '') AS quote, coalesce(max(content) FILTER (WHERE depth = 2), '') AS deeper
  FROM levels GROUP BY message_id
), answers AS (
  SELECT m.message_id, max(p.message_id) AS parent_id
  FROM parsed m JOIN parsed p ON p.own_text = m.quote AND p.quote = m.deeper AND p.message_id < m.message_id
  WHERE m.quote <> '' GROUP BY m.message_id
), chains AS (
  SELECT message_id, message_id AS conversation_id, CAST(0 AS BIGINT) AS turn FROM parsed WHERE message_id NOT IN (SELECT message_id FROM answers)
  UNION ALL
  SELECT a.message_id, c.conversation_id, c.turn + 1 FROM answers a JOIN chains c ON a.parent_id = c.message_id
)
SELECT c.message_id, c.conversation_id, a.parent_id, c.turn, p.own_text
FROM chains c JOIN parsed p USING (message_id) LEFT JOIN answers a USING (message_id)"""


def quoted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations of the support mailbox, rebuilt from what its messages quote."""
    return conversations(spark.read.parquet(f"{data_dir}/messages.parquet"))
