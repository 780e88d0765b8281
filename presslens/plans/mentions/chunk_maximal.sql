SELECT text_id, sent_idx, tok_idx, text, label, begin_pos, end_pos, tokens FROM {{walked_chunks}}
