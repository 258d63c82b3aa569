-- One entry per point: latest usable reply, else latest failure.
WITH {reply_cache}
SELECT * FROM reply_cache
