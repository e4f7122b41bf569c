tp, fp, fn, tn, printf('%.3f', recall), printf('%.3f', "precision"), printf('%.3f', f1), printf('%.3f', accuracy)
