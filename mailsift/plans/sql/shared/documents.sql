{mail_files},
{file_bags}
