SELECT doc_id, document_type, process_type, length(xml) AS n_chars, sha256(xml) AS xml_sha256
FROM market_documents
WHERE (document_type = 'A73' AND xml <> '')
    OR (document_type IN ('A75', 'A74', 'A71') AND length(xml) > 100)
