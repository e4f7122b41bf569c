(('0x' || md5(term)[:15])::BIGINT % width)::INT
