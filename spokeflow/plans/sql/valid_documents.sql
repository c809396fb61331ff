-- The feed documents as JSON, null where they are broken.
SELECT feed, if(json_valid(payload), payload, NULL)::JSON AS document FROM feed_documents
