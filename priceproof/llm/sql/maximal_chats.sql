WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS said
    FROM conversations WHERE conv_id IS NOT NULL),
framed AS (
    SELECT conv_id, turn, speaker, md5(length(speaker) || ':' || speaker || ':' || said) AS digest,
        '<|im_start|>' || regexp_replace(speaker, '<(\|im_(start|end)\|>)', '< \1', 'g') || chr(10) AS head,
        regexp_replace(said, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM turns),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, digest) AS n,
        ((n - 1) // 1024)::INT AS part
    FROM framed),
placed AS (
    SELECT *, sum(length(head || body) + 1) OVER (PARTITION BY conv_id, part ORDER BY n) - 1 AS body_end FROM numbered),
parts AS (
    SELECT conv_id, part, string_agg(head || body || chr(10), '' ORDER BY n) AS text,
        string_agg((body_end - length(body)) || ':' || body_end, ',' ORDER BY n) FILTER (speaker = 'assistant') AS spans
    FROM placed GROUP BY conv_id, part),
chats AS (SELECT conv_id, count(*) AS n_turns, list(digest ORDER BY n) AS digests FROM numbered GROUP BY conv_id),
beginnings AS (SELECT unnest(list_transform(range(1, n_turns), lambda n: digests[:n])) AS digests FROM chats),
maximal AS (
    SELECT min(conv_id) AS conv_id, n_turns, count(*) AS n_copies
    FROM chats ANTI JOIN beginnings USING (digests) GROUP BY digests, n_turns)
SELECT conv_id, n_turns, n_copies, part, text, coalesce(spans, '') AS loss_spans FROM maximal JOIN parts USING (conv_id)
