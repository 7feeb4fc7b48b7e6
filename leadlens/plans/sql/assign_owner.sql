-- use: attribution
SELECT source_id, tab, row_no, page_id, owner, segment_code, owner_from FROM owners
