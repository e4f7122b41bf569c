{documents},
{vectors},
{validation_roles},
{naive_bayes}
