-- Each conversation's messages before and after its first quit.
SELECT conv_id, count(*) AS messages, quit_turn, count(*) FILTER (quit_turn IS NULL OR turn < quit_turn) AS before_quit,
       count(*) FILTER (turn > quit_turn) AS after_quit
FROM (
    SELECT conv_id, turn, min(CASE WHEN regexp_full_match(text, '[qQ][uU][iI][tT]') THEN turn END)
                              OVER (PARTITION BY conv_id) AS quit_turn
    FROM (SELECT DISTINCT message_id, conv_id, turn, text FROM chat_messages)
)
GROUP BY conv_id, quit_turn
