SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp, order_date, updated_at, _ingested_at,
       _source_file, _batch_id
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY review_id
        ORDER BY updated_at DESC NULLS LAST, _ingested_at DESC NULLS LAST,
                 order_id DESC NULLS LAST, review_score DESC NULLS LAST,
                 review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST,
                 review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST,
                 order_date DESC NULLS LAST, _source_file DESC NULLS LAST, _batch_id DESC NULLS LAST
    ) AS rn
    FROM stg_order_reviews
    WHERE review_id IS NOT NULL AND order_id IS NOT NULL
) r
WHERE rn = 1
