"""Explicit schemas for all inputs. Schema inference is never used.

Every topic schema starts with the broker's `msg_id` and `arrived`. Arrival order is `arrived`, then `msg_id`.
"""

TOPIC_SCHEMA = "msg_id bigint, arrived timestamp, msg_key string, payload string"

TABLE_SCHEMAS = {
    "tweet_feed": "msg_id bigint, arrived timestamp, payload string",
    "bid_feed": "msg_id bigint, arrived timestamp, payload string",
    "event_feed": "msg_id bigint, arrived timestamp, payload string",
    "vector_feed": "msg_id bigint, arrived timestamp, payload string",
    "vector_ticks": "msg_id bigint, arrived timestamp, tick string, uid string, weight string, topic array<double>",
    "tag_ticks": "msg_id bigint, arrived timestamp, tick string, uid string, topic array<string>",
    "price_ticks": "msg_id bigint, arrived timestamp, line string",
    "winning_bids": "pid string, uid string, price double, ts timestamp, landed timestamp",
    "user_profiles": "uid string, state string",
    "bid_prices": "pid string, price double",
    "word_model": "line_no bigint, line string",
    "product_model": "line_no bigint, file_name string, line string",
    "ad_texts": "ad_id bigint, pid string, ad_text string",
}

# Typed tables written by the model loaders, which can also be used as inputs.
TYPED_MODEL_SCHEMAS = {
    "word_model": "line_no bigint, word string, vec array<double>",
    "product_model": "line_no bigint, file_name string, pid string, vec array<double>",
}

ARCHIVED_TICK_SCHEMA = "tick string, topic array<double>, uid string, weight string"

# Fields of JSON payloads from external producers.
MESSAGE_SCHEMA = {
    "timeStamp": "string",
    "userId": "string",
    "state": "string",
    "tweet": "array<string>",
}
BID_SCHEMA = {"timeStamp": "string", "productId": "string", "bidPrice": "double"}
EVENT_SCHEMA = {"timeStamp": "string", "uid": "string", "score": "map<string,double>"}

# Fields of internal JSON payloads, written only by this project's jobs.
VECTOR_SCHEMA = "timestamp string, uid string, topicVec array<double>, nWords bigint"
PAIR_EVENT_SCHEMA = "tick timestamp, uid string, score double, pid string"
WINNER_SCHEMA = "pid string, uid string, price double, ts timestamp"
