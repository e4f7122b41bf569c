if(length(term) % 2 = 1, 1, -1)
