{documents},
{vectors},
{holdout_roles},
{naive_bayes}
